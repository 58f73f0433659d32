-- Order-free fingerprint: rows and the sum of the first 15 hex digits of each row's hash.
WITH h AS (
    SELECT sha256(concat_ws('|',
        coalesce(CAST(purchase_id AS VARCHAR), '<null>'), coalesce(CAST(version_number AS VARCHAR), '<null>'),
        coalesce(version_type, '<null>'), coalesce(CAST(transaction_date AS VARCHAR), '<null>'),
        coalesce(CAST(order_date AS VARCHAR), '<null>'), coalesce(CAST(release_date AS VARCHAR), '<null>'),
        coalesce(CAST(gmv_date AS VARCHAR), '<null>'), coalesce(CAST(purchase_gross_value AS VARCHAR), '<null>'),
        coalesce(CAST(gmv_amount AS VARCHAR), '<null>'), coalesce(CAST(is_gmv_eligible AS VARCHAR), '<null>'),
        coalesce(subsidiary, '<null>'), coalesce(purchase_status, '<null>'),
        coalesce(CAST(buyer_id AS VARCHAR), '<null>'), coalesce(CAST(producer_id AS VARCHAR), '<null>'),
        coalesce(CAST(product_id AS VARCHAR), '<null>'), coalesce(CAST(item_quantity AS VARCHAR), '<null>'),
        coalesce(CAST(is_complete AS VARCHAR), '<null>'), coalesce(payload_hash, '<null>'))) AS h
    FROM gmv_history
)
SELECT count(*) AS rows,
       coalesce(sum(CAST(('0x' || substr(h, 1, 15))::BIGINT AS DECIMAL(38, 0))), 0)::DECIMAL(38, 0) AS fingerprint
FROM h
