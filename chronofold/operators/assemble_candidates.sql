-- Candidate facts on 2023-01-20: facts at the end of the day for the purchases it touched.
WITH header AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY transaction_datetime DESC NULLS LAST, transaction_date DESC NULLS LAST, buyer_id DESC NULLS LAST, prod_item_id DESC NULLS LAST, order_date DESC NULLS LAST, release_date DESC NULLS LAST, producer_id DESC NULLS LAST, purchase_partition DESC NULLS LAST, prod_item_partition DESC NULLS LAST, purchase_total_value DESC NULLS LAST, purchase_status DESC NULLS LAST) AS rn
        FROM purchase_events WHERE purchase_id IS NOT NULL AND transaction_date <= DATE '2023-01-20'
    ) WHERE rn = 1
),
item AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY transaction_datetime DESC NULLS LAST, transaction_date DESC NULLS LAST, prod_item_id DESC NULLS LAST, prod_item_partition DESC NULLS LAST, product_id DESC NULLS LAST, item_quantity DESC NULLS LAST, purchase_value DESC NULLS LAST) AS rn
        FROM item_events WHERE purchase_id IS NOT NULL AND transaction_date <= DATE '2023-01-20'
    ) WHERE rn = 1
),
extra AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY transaction_datetime DESC NULLS LAST, transaction_date DESC NULLS LAST, purchase_partition DESC NULLS LAST, subsidiary DESC NULLS LAST) AS rn
        FROM extra_info_events WHERE purchase_id IS NOT NULL AND transaction_date <= DATE '2023-01-20'
    ) WHERE rn = 1
),
src AS (
    SELECT h.purchase_id, h.order_date, h.release_date, h.purchase_status, h.buyer_id, h.producer_id,
           h.transaction_datetime AS src_purchase_event_ts, i.product_id, i.item_quantity,
           TRY_CAST(CAST(i.purchase_value AS VARCHAR) AS DECIMAL(18, 2)) AS purchase_gross_value,
           i.transaction_datetime AS src_product_item_event_ts,
           e.subsidiary AS raw_subsidiary, e.transaction_datetime AS src_extra_info_event_ts,
           h.release_date IS NOT NULL AND h.purchase_status IS NOT NULL
               AND h.purchase_status NOT IN ('CANCELADA', 'REEMBOLSADA') AS eligible,
           list_filter([CASE WHEN i.transaction_datetime IS NULL THEN 'product_item' END,
                        CASE WHEN e.transaction_datetime IS NULL THEN 'purchase_extra_info' END],
                       lambda x: x IS NOT NULL) AS missing_components
    FROM header h
    LEFT JOIN item i ON i.purchase_id = h.purchase_id
    LEFT JOIN extra e ON e.purchase_id = h.purchase_id
),
facts AS (
    SELECT purchase_id, order_date, release_date, release_date AS gmv_date, purchase_gross_value,
           CASE WHEN eligible AND purchase_gross_value IS NOT NULL THEN purchase_gross_value
                ELSE CAST(0 AS DECIMAL(18, 2)) END AS gmv_amount,
           eligible AS is_gmv_eligible,
           CASE WHEN purchase_status IN ('CANCELADA', 'REEMBOLSADA') THEN purchase_status
                WHEN release_date IS NULL THEN 'NOT_RELEASED'
                WHEN purchase_status IS NULL THEN 'STATUS_UNKNOWN' END AS gmv_ineligibility_reason,
           coalesce(raw_subsidiary, 'UNKNOWN') AS subsidiary, purchase_status, buyer_id, producer_id,
           product_id, item_quantity, len(missing_components) = 0 AS is_complete, missing_components,
           greatest(src_purchase_event_ts, src_product_item_event_ts, src_extra_info_event_ts)
               AS version_valid_from_ts,
           src_purchase_event_ts, src_product_item_event_ts, src_extra_info_event_ts
    FROM src
),
touched AS (
    SELECT purchase_id FROM purchase_events WHERE transaction_date = DATE '2023-01-20'
    UNION SELECT purchase_id FROM item_events WHERE transaction_date = DATE '2023-01-20'
    UNION SELECT purchase_id FROM extra_info_events WHERE transaction_date = DATE '2023-01-20'
)
SELECT f.*, sha256(concat_ws('|',
        coalesce(CAST(order_date AS VARCHAR), '<null>'), coalesce(CAST(release_date AS VARCHAR), '<null>'),
        coalesce(CAST(gmv_date AS VARCHAR), '<null>'), coalesce(purchase_status, '<null>'),
        coalesce(CAST(buyer_id AS VARCHAR), '<null>'), coalesce(CAST(producer_id AS VARCHAR), '<null>'),
        coalesce(CAST(product_id AS VARCHAR), '<null>'), coalesce(CAST(item_quantity AS VARCHAR), '<null>'),
        coalesce(CAST(purchase_gross_value AS VARCHAR), '<null>'), coalesce(subsidiary, '<null>'),
        coalesce(CAST(is_gmv_eligible AS VARCHAR), '<null>'), coalesce(CAST(gmv_amount AS VARCHAR), '<null>'))) AS payload_hash
FROM facts f WHERE f.purchase_id IN (SELECT purchase_id FROM touched WHERE purchase_id IS NOT NULL)
