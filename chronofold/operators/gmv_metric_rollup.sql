-- The four levels, each grouped on its own, over the facts (a view named facts).
WITH f AS (SELECT *, CAST(date_trunc('month', gmv_date) AS DATE) AS month FROM facts WHERE gmv_date IS NOT NULL),
levels AS (
    SELECT 'total' AS level, NULL AS month, NULL AS subsidiary, NULL AS producer_id,
           sum(gmv_amount) AS gmv, count(*) AS purchases, count(DISTINCT buyer_id) AS buyers FROM f HAVING count(*) > 0
    UNION ALL SELECT 'month', month, NULL, NULL, sum(gmv_amount), count(*), count(DISTINCT buyer_id) FROM f GROUP BY month
    UNION ALL SELECT 'subsidiary', month, subsidiary, NULL, sum(gmv_amount), count(*), count(DISTINCT buyer_id) FROM f GROUP BY month, subsidiary
    UNION ALL SELECT 'producer', month, subsidiary, producer_id, sum(gmv_amount), count(*), count(DISTINCT buyer_id)
    FROM f GROUP BY month, subsidiary, producer_id
)
SELECT level, month, subsidiary, producer_id, CAST(gmv AS DECIMAL(28, 2)) AS gmv, purchases, buyers FROM levels
