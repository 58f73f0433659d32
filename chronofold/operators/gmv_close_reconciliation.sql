-- Each (month, subsidiary) that a version ever lay in: the snapshots at the close and now, and
-- every later version's effect on the cell, each looked up on its own.
WITH cells AS (
    SELECT DISTINCT CAST(date_trunc('month', gmv_date) AS DATE) AS month, subsidiary, last_day(gmv_date) AS closes
    FROM gmv_history WHERE gmv_date IS NOT NULL
),
effects AS (
    SELECT c.month, c.subsidiary, n.version_type,
           CASE WHEN date_trunc('month', n.gmv_date) = c.month AND n.subsidiary IS NOT DISTINCT FROM c.subsidiary THEN n.gmv_amount ELSE 0 END
         - CASE WHEN date_trunc('month', p.gmv_date) = c.month AND p.subsidiary IS NOT DISTINCT FROM c.subsidiary THEN p.gmv_amount ELSE 0 END AS change
    FROM cells c JOIN gmv_history n ON n.transaction_date > c.closes
    LEFT JOIN gmv_history p ON p.purchase_id = n.purchase_id AND p.version_number = n.version_number - 1
),
at_close AS (
    SELECT c.month, c.subsidiary, h.* EXCLUDE (subsidiary), h.subsidiary AS lies_in,
           row_number() OVER (PARTITION BY c.month, c.subsidiary, h.purchase_id ORDER BY h.version_number DESC) AS rn
    FROM cells c JOIN gmv_history h ON h.transaction_date <= c.closes
),
now AS (
    SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY version_number DESC) AS rn FROM gmv_history
)
SELECT c.month, c.subsidiary,
    CAST(coalesce((SELECT sum(gmv_amount) FROM at_close a WHERE rn = 1 AND a.month = c.month AND a.subsidiary = c.subsidiary
                   AND date_trunc('month', gmv_date) = c.month AND lies_in = c.subsidiary), 0) AS DECIMAL(28, 2)) AS gmv_at_close,
    CAST(coalesce((SELECT sum(change) FROM effects e WHERE e.month = c.month AND e.subsidiary = c.subsidiary
                   AND version_type = 'INITIAL'), 0) AS DECIMAL(28, 2)) AS new_purchases,
    CAST(coalesce((SELECT sum(change) FROM effects e WHERE e.month = c.month AND e.subsidiary = c.subsidiary
                   AND version_type = 'LATE_ARRIVAL'), 0) AS DECIMAL(28, 2)) AS late_arrivals,
    CAST(coalesce((SELECT sum(change) FROM effects e WHERE e.month = c.month AND e.subsidiary = c.subsidiary
                   AND version_type = 'RESTATEMENT'), 0) AS DECIMAL(28, 2)) AS restatements,
    CAST(coalesce((SELECT sum(gmv_amount) FROM now n WHERE rn = 1 AND date_trunc('month', n.gmv_date) = c.month
                   AND n.subsidiary = c.subsidiary), 0) AS DECIMAL(28, 2)) AS gmv_now
FROM cells c
