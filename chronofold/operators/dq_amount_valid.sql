-- Versions with a missing or negative amount.
SELECT purchase_id, version_number, gmv_amount FROM gmv_history WHERE gmv_amount IS NULL OR gmv_amount < 0
