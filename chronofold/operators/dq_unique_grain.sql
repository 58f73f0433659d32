-- (purchase, version) pairs stored more than once.
SELECT purchase_id, version_number, count(*) AS rows FROM gmv_history
GROUP BY purchase_id, version_number HAVING count(*) > 1
