-- Facts (a view named facts) joined to the newest cost row of each purchase (a view named costs).
WITH borne AS (
    SELECT f.gmv_date AS date, f.subsidiary, f.gmv_amount,
           CASE WHEN f.is_gmv_eligible THEN TRY_CAST(CAST(c.order_transaction_cost_vat_value AS VARCHAR) AS DECIMAL(18, 2)) END AS vat,
           CASE WHEN f.is_gmv_eligible THEN TRY_CAST(CAST(c.order_transaction_cost_installment_value AS VARCHAR) AS DECIMAL(18, 2)) END AS inst
    FROM facts f LEFT JOIN costs c USING (purchase_id) WHERE f.gmv_date IS NOT NULL
),
sums AS (
    SELECT date, subsidiary, sum(gmv_amount) AS gmv, coalesce(sum(vat), 0) AS vat, coalesce(sum(inst), 0) AS inst, count(*) AS purchases
    FROM borne GROUP BY date, subsidiary
)
SELECT date, subsidiary, CAST(gmv AS DECIMAL(28, 2)) AS gmv, CAST(vat AS DECIMAL(28, 2)) AS vat_cost,
       CAST(inst AS DECIMAL(28, 2)) AS installment_cost, CAST(gmv - vat - inst AS DECIMAL(28, 2)) AS net_gmv, purchases
FROM sums
