-- Daily GMV by subsidiary as known at the end of 2023-01-20: cut, pick, then filter.
WITH snap AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY version_number DESC, inserted_at DESC NULLS LAST, version_id DESC NULLS LAST, gmv_date DESC NULLS LAST, subsidiary DESC NULLS LAST, gmv_amount DESC NULLS LAST) AS rn
        FROM gmv_history WHERE transaction_date <= DATE '2023-01-20'
    ) WHERE rn = 1
)
SELECT gmv_date AS date, subsidiary, CAST(sum(gmv_amount) AS DECIMAL(28, 2)) AS gmv, count(*) AS purchases
FROM snap WHERE gmv_date IS NOT NULL
GROUP BY ALL ORDER BY date, subsidiary
