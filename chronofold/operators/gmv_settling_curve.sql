-- A snapshot of the history at the end of every day, then each lag's release days looked up in them.
WITH days AS (
    SELECT min(d) AS f, max(d) AS l FROM (
        SELECT transaction_date AS d FROM purchase_events UNION ALL SELECT transaction_date FROM item_events
        UNION ALL SELECT transaction_date FROM extra_info_events)
),
calendar AS (SELECT f, l, f + CAST(n AS INTEGER) AS day, n FROM days, LATERAL (SELECT unnest(range(0, l - f + 1)) AS n)),
seen AS (
    SELECT c.day, h.gmv_date, h.gmv_amount,
           row_number() OVER (PARTITION BY c.day, h.purchase_id ORDER BY h.version_number DESC) AS rn
    FROM calendar c JOIN gmv_history h ON h.transaction_date <= c.day
),
known AS (SELECT day, gmv_date, sum(gmv_amount) AS gmv FROM seen WHERE rn = 1 GROUP BY day, gmv_date),
sums AS (
    SELECT k.n, CAST(coalesce(sum(a.gmv), 0) AS DECIMAL(28, 2)) AS gmv_known, CAST(coalesce(sum(b.gmv), 0) AS DECIMAL(28, 2)) AS gmv_final
    FROM calendar k JOIN calendar r ON r.day <= k.l - CAST(k.n AS INTEGER)
    LEFT JOIN known a ON a.gmv_date = r.day AND a.day = r.day + CAST(k.n AS INTEGER)
    LEFT JOIN known b ON b.gmv_date = r.day AND b.day = k.l
    GROUP BY k.n
)
SELECT CAST(n AS INTEGER) AS lag_days, gmv_known, gmv_final, CAST(gmv_known AS DOUBLE) / nullif(CAST(gmv_final AS DOUBLE), 0) AS settled FROM sums
