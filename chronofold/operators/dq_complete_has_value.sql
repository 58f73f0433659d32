-- Complete versions without a gross value.
SELECT purchase_id, version_number, gmv_amount FROM gmv_history
WHERE is_complete = true AND purchase_gross_value IS NULL
