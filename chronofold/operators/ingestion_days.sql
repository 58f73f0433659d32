-- Days with at least one row in any of the three GMV feeds.
SELECT DISTINCT transaction_date AS day FROM (
    SELECT transaction_date FROM purchase_events
    UNION ALL SELECT transaction_date FROM item_events
    UNION ALL SELECT transaction_date FROM extra_info_events
) WHERE transaction_date IS NOT NULL
ORDER BY day
