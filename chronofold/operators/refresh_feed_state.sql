-- Keys in each feed state at the end of 2023-01-20.
SELECT 'purchase' AS feed, DATE '2023-01-20' AS state_date, count(DISTINCT purchase_id) AS keys
FROM purchase_events WHERE transaction_date <= DATE '2023-01-20' AND purchase_id IS NOT NULL
UNION ALL
SELECT 'product_item', DATE '2023-01-20', count(DISTINCT purchase_id)
FROM item_events WHERE transaction_date <= DATE '2023-01-20' AND purchase_id IS NOT NULL
UNION ALL
SELECT 'purchase_extra_info', DATE '2023-01-20', count(DISTINCT purchase_id)
FROM extra_info_events WHERE transaction_date <= DATE '2023-01-20' AND purchase_id IS NOT NULL
