-- The batch day's versions against the mean of [D-30, D] over days with rows, D = 2023-01-31.
WITH per_day AS (
    SELECT transaction_date, count(*) AS n FROM gmv_history
    WHERE transaction_date BETWEEN DATE '2023-01-31' - INTERVAL 30 DAY AND DATE '2023-01-31'
    GROUP BY 1
),
s AS (
    SELECT coalesce(sum(n) FILTER (WHERE transaction_date = DATE '2023-01-31'), 0)::BIGINT AS versions,
           avg(n)::DOUBLE AS window_mean
    FROM per_day
)
SELECT DATE '2023-01-31' AS day, versions, window_mean,
       coalesce(window_mean > 0 AND versions > 5.0 * window_mean, false) AS fired
FROM s
