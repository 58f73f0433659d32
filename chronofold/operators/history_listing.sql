-- Every stored version with its type, amount, flags and reasons.
SELECT purchase_id, version_number AS v, transaction_date AS ingested_on, version_type, subsidiary,
       gmv_date, gmv_amount, is_gmv_eligible AS eligible, purchase_status AS status,
       is_complete AS complete, change_reason
FROM gmv_history ORDER BY purchase_id, v
