-- Newest extra-info event per purchase; a NULL subsidiary in the winner stays NULL.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY
        transaction_datetime DESC NULLS LAST, transaction_date DESC NULLS LAST,
        purchase_partition DESC NULLS LAST, subsidiary DESC NULLS LAST) AS rn
    FROM extra_info_events WHERE purchase_id IS NOT NULL
) WHERE rn = 1
