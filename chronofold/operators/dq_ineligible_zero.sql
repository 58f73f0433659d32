-- Ineligible versions that still carry an amount.
SELECT purchase_id, version_number, gmv_amount, gmv_ineligibility_reason FROM gmv_history
WHERE is_gmv_eligible = false AND gmv_amount IS NOT NULL AND gmv_amount <> 0
