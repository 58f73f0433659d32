-- Versions per day over [2023-01-01, 2023-01-31] with the mean over days that have rows.
WITH per_day AS (
    SELECT transaction_date AS day, count(*) AS versions FROM gmv_history
    WHERE transaction_date BETWEEN DATE '2023-01-31' - INTERVAL 30 DAY AND DATE '2023-01-31'
    GROUP BY 1
)
SELECT day, versions, avg(versions) OVER () AS window_mean FROM per_day ORDER BY day
