-- Versions dated after the gated batch, 2023-01-20.
SELECT purchase_id, version_number, transaction_date FROM gmv_history
WHERE transaction_date > DATE '2023-01-20'
