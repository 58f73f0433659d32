-- Versions with no subsidiary at all.
SELECT purchase_id, version_number, transaction_date FROM gmv_history WHERE subsidiary IS NULL
