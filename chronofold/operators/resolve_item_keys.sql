-- Items changed on 2023-01-20 mapped to every purchase whose header then points at them.
WITH headers AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY
            transaction_datetime DESC NULLS LAST, transaction_date DESC NULLS LAST, buyer_id DESC NULLS LAST, prod_item_id DESC NULLS LAST, order_date DESC NULLS LAST, release_date DESC NULLS LAST, producer_id DESC NULLS LAST, purchase_partition DESC NULLS LAST, prod_item_partition DESC NULLS LAST, purchase_total_value DESC NULLS LAST, purchase_status DESC NULLS LAST) AS rn
        FROM purchase_events WHERE purchase_id IS NOT NULL AND transaction_date <= DATE '2023-01-20'
    ) WHERE rn = 1
)
SELECT DISTINCT h.prod_item_id, h.purchase_id
FROM headers h
JOIN (SELECT DISTINCT prod_item_id FROM item_events WHERE transaction_date = DATE '2023-01-20') c
  ON c.prod_item_id = h.prod_item_id
