-- Versions sharing a non-NULL payload hash with the purchase's preceding version.
WITH v AS (
    SELECT purchase_id, version_number,
           lag(version_number) OVER (PARTITION BY purchase_id ORDER BY version_number) AS previous_version
    FROM (SELECT DISTINCT purchase_id, version_number FROM gmv_history)
)
SELECT DISTINCT v.purchase_id, v.version_number, v.previous_version
FROM v
JOIN gmv_history cur ON cur.purchase_id = v.purchase_id AND cur.version_number = v.version_number
JOIN gmv_history prev ON prev.purchase_id = v.purchase_id AND prev.version_number = v.previous_version
WHERE cur.payload_hash IS NOT NULL AND cur.payload_hash = prev.payload_hash
