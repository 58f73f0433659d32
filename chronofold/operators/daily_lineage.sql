-- What each batch changed and why.
SELECT transaction_date AS ingestion_day, batch_id, purchase_id, version_number AS v, version_type,
       change_reason, gmv_date, gmv_amount, subsidiary
FROM gmv_history ORDER BY ingestion_day, purchase_id, v
