-- Per purchase: stored rows, highest version and first day seen.
SELECT purchase_id, count(*) AS versions, max(version_number) AS max_version,
       min(transaction_date) AS first_seen
FROM gmv_history GROUP BY purchase_id
