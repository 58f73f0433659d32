-- Newest event per purchase: timestamp (NULL oldest), then ingestion day, then the
-- remaining columns in declared order, all descending with NULLs losing.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY
        transaction_datetime DESC NULLS LAST, transaction_date DESC NULLS LAST, buyer_id DESC NULLS LAST, prod_item_id DESC NULLS LAST, order_date DESC NULLS LAST, release_date DESC NULLS LAST, producer_id DESC NULLS LAST, purchase_partition DESC NULLS LAST, prod_item_partition DESC NULLS LAST, purchase_total_value DESC NULLS LAST, purchase_status DESC NULLS LAST) AS rn
    FROM purchase_events WHERE purchase_id IS NOT NULL
) WHERE rn = 1
