-- Total current GMV over every purchase.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY version_number DESC, inserted_at DESC NULLS LAST, version_id DESC NULLS LAST, gmv_amount DESC NULLS LAST) AS rn FROM gmv_history
    ) WHERE rn = 1
)
SELECT CAST(sum(gmv_amount) AS DECIMAL(28, 2)) AS gmv FROM cur
