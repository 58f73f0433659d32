-- Versions known before the UTC date of the event they reflect.
SELECT purchase_id, version_number, transaction_date, version_valid_from_ts FROM gmv_history
WHERE transaction_date < CAST(timezone('UTC', version_valid_from_ts) AS DATE)
