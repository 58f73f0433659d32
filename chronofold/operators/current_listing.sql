-- One row per purchase: current GMV and why it earns none.
SELECT purchase_id, version_number AS v, subsidiary, gmv_date, gmv_amount, purchase_status AS status,
       gmv_ineligibility_reason AS why_not
FROM (
    SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY version_number DESC, inserted_at DESC NULLS LAST, version_id DESC NULLS LAST, subsidiary DESC NULLS LAST, gmv_date DESC NULLS LAST, gmv_amount DESC NULLS LAST, purchase_status DESC NULLS LAST, gmv_ineligibility_reason DESC NULLS LAST) AS rn FROM gmv_history
) WHERE rn = 1 ORDER BY purchase_id
