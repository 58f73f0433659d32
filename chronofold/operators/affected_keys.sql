-- Purchases touched on 2023-01-20 by any feed.
SELECT DISTINCT purchase_id FROM (
    SELECT purchase_id FROM purchase_events WHERE transaction_date = DATE '2023-01-20'
    UNION ALL SELECT purchase_id FROM item_events WHERE transaction_date = DATE '2023-01-20'
    UNION ALL SELECT purchase_id FROM extra_info_events WHERE transaction_date = DATE '2023-01-20'
) WHERE purchase_id IS NOT NULL
