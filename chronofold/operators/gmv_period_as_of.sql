-- Daily GMV of 2023-01-01..2023-01-15 as known at three cutoffs, side by side.
WITH cutoffs AS (
    SELECT unnest([DATE '2023-01-10', DATE '2023-01-20', DATE '2023-01-31']) AS as_of
),
snap AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT c.as_of, h.*, row_number() OVER (PARTITION BY c.as_of, h.purchase_id ORDER BY version_number DESC, inserted_at DESC NULLS LAST, version_id DESC NULLS LAST, gmv_date DESC NULLS LAST, subsidiary DESC NULLS LAST, gmv_amount DESC NULLS LAST) AS rn
        FROM cutoffs c JOIN gmv_history h ON h.transaction_date <= c.as_of
    ) WHERE rn = 1
)
SELECT as_of, gmv_date AS date, subsidiary, CAST(sum(gmv_amount) AS DECIMAL(28, 2)) AS gmv,
       count(*) AS purchases
FROM snap WHERE gmv_date BETWEEN DATE '2023-01-01' AND DATE '2023-01-15'
GROUP BY ALL ORDER BY as_of, date, subsidiary
