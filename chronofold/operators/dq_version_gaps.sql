-- Purchases whose highest version differs from their row count.
SELECT purchase_id, count(*) AS versions, max(version_number) AS max_version FROM gmv_history
GROUP BY purchase_id HAVING max(version_number) <> count(*)
