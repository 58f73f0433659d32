-- Versions and restatements of 2023-01-31; fires at 10+ rows and a rate of 0.5 or more.
WITH s AS (
    SELECT count(*)::BIGINT AS versions,
           count(*) FILTER (WHERE version_type = 'RESTATEMENT')::BIGINT AS restatements
    FROM gmv_history WHERE transaction_date = DATE '2023-01-31'
)
SELECT DATE '2023-01-31' AS day, versions, restatements,
       versions >= 10 AND restatements >= 0.5 * versions AS fired
FROM s
