-- Rows landed per feed and ingestion day; a missing day is the UTC date of the event.
SELECT feed, day, count(*) AS rows FROM (
    SELECT 'purchase' AS feed, coalesce(transaction_date, CAST(timezone('UTC', transaction_datetime) AS DATE)) AS day
    FROM purchase_events
    UNION ALL
    SELECT 'product_item', coalesce(transaction_date, CAST(timezone('UTC', transaction_datetime) AS DATE))
    FROM item_events
    UNION ALL
    SELECT 'purchase_extra_info', coalesce(transaction_date, CAST(timezone('UTC', transaction_datetime) AS DATE))
    FROM extra_info_events
) GROUP BY feed, day ORDER BY feed, day
