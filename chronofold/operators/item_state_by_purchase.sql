-- Newest item event per purchase; rows without a purchase are ignored.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY
        transaction_datetime DESC NULLS LAST, transaction_date DESC NULLS LAST,
        prod_item_id DESC NULLS LAST, prod_item_partition DESC NULLS LAST,
        product_id DESC NULLS LAST, item_quantity DESC NULLS LAST,
        purchase_value DESC NULLS LAST) AS rn
    FROM item_events WHERE purchase_id IS NOT NULL
) WHERE rn = 1
