-- Purchases in the item, extra-info or cost feed by 2023-02-15 that the header feed does not have by then.
WITH parts AS (
    SELECT 1 AS n, 'product_item' AS part, purchase_id, transaction_date FROM item_events
    UNION ALL SELECT 2, 'purchase_extra_info', purchase_id, transaction_date FROM extra_info_events
    UNION ALL SELECT 3, 'order_transaction_cost_hist', purchase_id, transaction_date FROM cost_events
),
waiting AS (
    SELECT DISTINCT n, part, purchase_id, min(transaction_date) OVER (PARTITION BY purchase_id) AS first_landed FROM parts
    WHERE transaction_date <= DATE '2023-02-15' AND purchase_id IS NOT NULL AND purchase_id NOT IN (
        SELECT purchase_id FROM purchase_events WHERE transaction_date <= DATE '2023-02-15' AND purchase_id IS NOT NULL)
),
item AS (
    SELECT purchase_id, purchase_value, row_number() OVER (PARTITION BY purchase_id ORDER BY
        transaction_datetime DESC NULLS LAST, transaction_date DESC NULLS LAST, prod_item_id DESC NULLS LAST,
        prod_item_partition DESC NULLS LAST, product_id DESC NULLS LAST, item_quantity DESC NULLS LAST,
        purchase_value DESC NULLS LAST) AS rn
    FROM item_events WHERE transaction_date <= DATE '2023-02-15'
)
SELECT w.purchase_id, list(w.part ORDER BY w.n) AS components, w.first_landed,
       CAST(DATE '2023-02-15' - w.first_landed AS INTEGER) AS days_waiting,
       TRY_CAST(CAST(any_value(i.purchase_value) AS VARCHAR) AS DECIMAL(18, 2)) AS waiting_value
FROM waiting w LEFT JOIN item i ON i.purchase_id = w.purchase_id AND i.rn = 1
GROUP BY w.purchase_id, w.first_landed
