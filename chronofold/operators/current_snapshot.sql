-- Highest stored version of every purchase; duplicates count once, ties go to the
-- latest insert, then the greatest version id.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY version_number DESC, inserted_at DESC NULLS LAST, version_id DESC NULLS LAST, version_type DESC NULLS LAST, order_date DESC NULLS LAST, release_date DESC NULLS LAST, gmv_date DESC NULLS LAST, purchase_gross_value DESC NULLS LAST, gmv_amount DESC NULLS LAST, is_gmv_eligible DESC NULLS LAST, gmv_ineligibility_reason DESC NULLS LAST, subsidiary DESC NULLS LAST, purchase_status DESC NULLS LAST, buyer_id DESC NULLS LAST, producer_id DESC NULLS LAST, product_id DESC NULLS LAST, item_quantity DESC NULLS LAST, is_complete DESC NULLS LAST) AS rn
    FROM gmv_history
) WHERE rn = 1
