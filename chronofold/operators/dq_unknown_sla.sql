-- Purchases still UNKNOWN now and first seen before 2023-01-31 minus 7 days.
WITH cur AS (
    SELECT purchase_id, subsidiary FROM (
        SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY version_number DESC, inserted_at DESC NULLS LAST, version_id DESC NULLS LAST, subsidiary DESC NULLS LAST) AS rn FROM gmv_history
    ) WHERE rn = 1
),
seen AS (SELECT purchase_id, min(transaction_date) AS first_seen FROM gmv_history GROUP BY purchase_id)
SELECT s.purchase_id, s.first_seen FROM cur c JOIN seen s USING (purchase_id)
WHERE c.subsidiary = 'UNKNOWN' AND s.first_seen < DATE '2023-01-31' - INTERVAL 7 DAY
