-- Purchases whose GMV amount, date or subsidiary differ between 2023-01-15 and now.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY version_number DESC, inserted_at DESC NULLS LAST, version_id DESC NULLS LAST, gmv_amount DESC NULLS LAST, gmv_date DESC NULLS LAST, subsidiary DESC NULLS LAST, change_reason DESC NULLS LAST) AS rn FROM gmv_history
),
before AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY version_number DESC, inserted_at DESC NULLS LAST, version_id DESC NULLS LAST, gmv_amount DESC NULLS LAST, gmv_date DESC NULLS LAST, subsidiary DESC NULLS LAST, change_reason DESC NULLS LAST) AS rn
        FROM gmv_history WHERE transaction_date <= DATE '2023-01-15'
    ) WHERE rn = 1
),
after AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1)
SELECT coalesce(a.purchase_id, b.purchase_id) AS purchase_id,
       b.gmv_date AS gmv_date_before, a.gmv_date AS gmv_date_after,
       b.subsidiary AS subsidiary_before, a.subsidiary AS subsidiary_after,
       coalesce(b.gmv_amount, 0)::DECIMAL(18, 2) AS gmv_before,
       coalesce(a.gmv_amount, 0)::DECIMAL(18, 2) AS gmv_after,
       (coalesce(a.gmv_amount, 0) - coalesce(b.gmv_amount, 0))::DECIMAL(19, 2) AS delta,
       a.change_reason AS latest_reason
FROM after a FULL OUTER JOIN before b ON a.purchase_id = b.purchase_id
WHERE a.gmv_amount IS DISTINCT FROM b.gmv_amount
   OR a.gmv_date IS DISTINCT FROM b.gmv_date
   OR a.subsidiary IS DISTINCT FROM b.subsidiary
ORDER BY purchase_id
