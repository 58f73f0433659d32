-- The history known by 2023-01-20, saved apart, against the live history.
WITH earlier AS (SELECT * FROM gmv_history WHERE transaction_date <= DATE '2023-01-20'),
missing AS (SELECT * FROM earlier EXCEPT ALL SELECT * FROM gmv_history)
SELECT (SELECT count(*) FROM earlier) AS earlier_rows, (SELECT count(*) FROM gmv_history) AS later_rows,
       (SELECT count(*) FROM missing) AS missing_rows,
       (SELECT count(*) FROM missing) = 0 AND (SELECT count(*) FROM gmv_history) > (SELECT count(*) FROM earlier) AS ok
