-- Folding the rows of (2023-01-15, 2023-01-20] into the state at 2023-01-15 gives
-- the state at 2023-01-20.
SELECT * EXCLUDE (rn), DATE '2023-01-20' AS state_date FROM (
    SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY
        transaction_datetime DESC NULLS LAST, transaction_date DESC NULLS LAST, buyer_id DESC NULLS LAST, prod_item_id DESC NULLS LAST, order_date DESC NULLS LAST, release_date DESC NULLS LAST, producer_id DESC NULLS LAST, purchase_partition DESC NULLS LAST, prod_item_partition DESC NULLS LAST, purchase_total_value DESC NULLS LAST, purchase_status DESC NULLS LAST) AS rn
    FROM purchase_events WHERE purchase_id IS NOT NULL AND transaction_date <= DATE '2023-01-20'
) WHERE rn = 1
