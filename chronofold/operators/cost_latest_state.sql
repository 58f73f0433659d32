-- Newest transaction-cost event per purchase, same last-writer-wins rule.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY
        transaction_datetime DESC NULLS LAST, transaction_date DESC NULLS LAST,
        purchase_partition DESC NULLS LAST, order_transaction_cost_vat_value DESC NULLS LAST,
        order_transaction_cost_installment_value DESC NULLS LAST,
        order_transaction_cost_date DESC NULLS LAST) AS rn
    FROM cost_events WHERE purchase_id IS NOT NULL
) WHERE rn = 1
