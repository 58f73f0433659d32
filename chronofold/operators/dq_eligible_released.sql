-- Eligible versions without a release date.
SELECT purchase_id, version_number, gmv_date FROM gmv_history
WHERE is_gmv_eligible = true AND release_date IS NULL
