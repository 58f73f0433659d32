-- Rows a load of 2023-01-20 appends: the day's candidates that are new or whose
-- payload differs from the purchase's last stored version before the day.
WITH header AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY transaction_datetime DESC NULLS LAST, transaction_date DESC NULLS LAST, buyer_id DESC NULLS LAST, prod_item_id DESC NULLS LAST, order_date DESC NULLS LAST, release_date DESC NULLS LAST, producer_id DESC NULLS LAST, purchase_partition DESC NULLS LAST, prod_item_partition DESC NULLS LAST, purchase_total_value DESC NULLS LAST, purchase_status DESC NULLS LAST) AS rn
        FROM purchase_events WHERE purchase_id IS NOT NULL AND transaction_date <= DATE '2023-01-20'
    ) WHERE rn = 1
),
item AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY transaction_datetime DESC NULLS LAST, transaction_date DESC NULLS LAST, prod_item_id DESC NULLS LAST, prod_item_partition DESC NULLS LAST, product_id DESC NULLS LAST, item_quantity DESC NULLS LAST, purchase_value DESC NULLS LAST) AS rn
        FROM item_events WHERE purchase_id IS NOT NULL AND transaction_date <= DATE '2023-01-20'
    ) WHERE rn = 1
),
extra AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY transaction_datetime DESC NULLS LAST, transaction_date DESC NULLS LAST, purchase_partition DESC NULLS LAST, subsidiary DESC NULLS LAST) AS rn
        FROM extra_info_events WHERE purchase_id IS NOT NULL AND transaction_date <= DATE '2023-01-20'
    ) WHERE rn = 1
),
src AS (
    SELECT h.purchase_id, h.order_date, h.release_date, h.purchase_status, h.buyer_id, h.producer_id,
           h.transaction_datetime AS src_purchase_event_ts, i.product_id, i.item_quantity,
           TRY_CAST(CAST(i.purchase_value AS VARCHAR) AS DECIMAL(18, 2)) AS purchase_gross_value,
           i.transaction_datetime AS src_product_item_event_ts,
           e.subsidiary AS raw_subsidiary, e.transaction_datetime AS src_extra_info_event_ts,
           h.release_date IS NOT NULL AND h.purchase_status IS NOT NULL
               AND h.purchase_status NOT IN ('CANCELADA', 'REEMBOLSADA') AS eligible,
           list_filter([CASE WHEN i.transaction_datetime IS NULL THEN 'product_item' END,
                        CASE WHEN e.transaction_datetime IS NULL THEN 'purchase_extra_info' END],
                       lambda x: x IS NOT NULL) AS missing_components
    FROM header h
    LEFT JOIN item i ON i.purchase_id = h.purchase_id
    LEFT JOIN extra e ON e.purchase_id = h.purchase_id
),
facts AS (
    SELECT purchase_id, order_date, release_date, release_date AS gmv_date, purchase_gross_value,
           CASE WHEN eligible AND purchase_gross_value IS NOT NULL THEN purchase_gross_value
                ELSE CAST(0 AS DECIMAL(18, 2)) END AS gmv_amount,
           eligible AS is_gmv_eligible,
           CASE WHEN purchase_status IN ('CANCELADA', 'REEMBOLSADA') THEN purchase_status
                WHEN release_date IS NULL THEN 'NOT_RELEASED'
                WHEN purchase_status IS NULL THEN 'STATUS_UNKNOWN' END AS gmv_ineligibility_reason,
           coalesce(raw_subsidiary, 'UNKNOWN') AS subsidiary, purchase_status, buyer_id, producer_id,
           product_id, item_quantity, len(missing_components) = 0 AS is_complete, missing_components,
           greatest(src_purchase_event_ts, src_product_item_event_ts, src_extra_info_event_ts)
               AS version_valid_from_ts,
           src_purchase_event_ts, src_product_item_event_ts, src_extra_info_event_ts
    FROM src
),
touched AS (
    SELECT purchase_id FROM purchase_events WHERE transaction_date = DATE '2023-01-20'
    UNION SELECT purchase_id FROM item_events WHERE transaction_date = DATE '2023-01-20'
    UNION SELECT purchase_id FROM extra_info_events WHERE transaction_date = DATE '2023-01-20'
),
candidates AS (
    SELECT f.*, sha256(concat_ws('|',
            coalesce(CAST(order_date AS VARCHAR), '<null>'), coalesce(CAST(release_date AS VARCHAR), '<null>'),
            coalesce(CAST(gmv_date AS VARCHAR), '<null>'), coalesce(purchase_status, '<null>'),
            coalesce(CAST(buyer_id AS VARCHAR), '<null>'), coalesce(CAST(producer_id AS VARCHAR), '<null>'),
            coalesce(CAST(product_id AS VARCHAR), '<null>'), coalesce(CAST(item_quantity AS VARCHAR), '<null>'),
            coalesce(CAST(purchase_gross_value AS VARCHAR), '<null>'), coalesce(subsidiary, '<null>'),
            coalesce(CAST(is_gmv_eligible AS VARCHAR), '<null>'), coalesce(CAST(gmv_amount AS VARCHAR), '<null>'))) AS payload_hash
    FROM facts f WHERE f.purchase_id IN (SELECT purchase_id FROM touched WHERE purchase_id IS NOT NULL)
),
anchors AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY version_number DESC, inserted_at DESC NULLS LAST, version_id DESC NULLS LAST, order_date DESC NULLS LAST, release_date DESC NULLS LAST, gmv_date DESC NULLS LAST, purchase_gross_value DESC NULLS LAST, gmv_amount DESC NULLS LAST, is_gmv_eligible DESC NULLS LAST, gmv_ineligibility_reason DESC NULLS LAST, subsidiary DESC NULLS LAST, purchase_status DESC NULLS LAST, buyer_id DESC NULLS LAST, producer_id DESC NULLS LAST, product_id DESC NULLS LAST, item_quantity DESC NULLS LAST, is_complete DESC NULLS LAST, missing_components DESC NULLS LAST, version_valid_from_ts DESC NULLS LAST, src_purchase_event_ts DESC NULLS LAST, src_product_item_event_ts DESC NULLS LAST, src_extra_info_event_ts DESC NULLS LAST, payload_hash DESC NULLS LAST, transaction_date DESC NULLS LAST) AS rn
        FROM gmv_history WHERE transaction_date < DATE '2023-01-20'
    ) WHERE rn = 1
),
born AS (
    SELECT c.*, a.purchase_id IS NOT NULL AS has_prev,
           CAST(coalesce(a.version_number, 0) + 1 AS INTEGER) AS version_number,
           a.subsidiary AS prev_subsidiary,
           coalesce(len(a.missing_components), 2147483647) AS prev_missing,
           list_filter([
            CASE WHEN c.release_date IS DISTINCT FROM a.release_date THEN 'RELEASE_DATE_CHANGED' END,
            CASE WHEN c.order_date IS DISTINCT FROM a.order_date THEN 'ORDER_DATE_CHANGED' END,
            CASE WHEN c.purchase_status IS DISTINCT FROM a.purchase_status THEN 'STATUS_CHANGED' END,
            CASE WHEN c.purchase_gross_value IS DISTINCT FROM a.purchase_gross_value THEN 'VALUE_CORRECTED' END,
            CASE WHEN c.item_quantity IS DISTINCT FROM a.item_quantity THEN 'QUANTITY_CORRECTED' END,
            CASE WHEN c.buyer_id IS DISTINCT FROM a.buyer_id THEN 'BUYER_CHANGED' END,
            CASE WHEN c.producer_id IS DISTINCT FROM a.producer_id THEN 'PRODUCER_CHANGED' END,
            CASE WHEN c.product_id IS DISTINCT FROM a.product_id THEN 'PRODUCT_CHANGED' END], lambda x: x IS NOT NULL) AS field_reasons
    FROM candidates c LEFT JOIN anchors a ON a.purchase_id = c.purchase_id
    WHERE a.purchase_id IS NULL
       OR c.order_date IS DISTINCT FROM a.order_date
       OR c.release_date IS DISTINCT FROM a.release_date
       OR c.gmv_date IS DISTINCT FROM a.gmv_date
       OR c.purchase_status IS DISTINCT FROM a.purchase_status
       OR c.buyer_id IS DISTINCT FROM a.buyer_id
       OR c.producer_id IS DISTINCT FROM a.producer_id
       OR c.product_id IS DISTINCT FROM a.product_id
       OR c.item_quantity IS DISTINCT FROM a.item_quantity
       OR c.purchase_gross_value IS DISTINCT FROM a.purchase_gross_value
       OR c.subsidiary IS DISTINCT FROM a.subsidiary
       OR c.is_gmv_eligible IS DISTINCT FROM a.is_gmv_eligible
       OR c.gmv_amount IS DISTINCT FROM a.gmv_amount
)
SELECT purchase_id, version_number,
       sha256(CAST(purchase_id AS VARCHAR) || '|' || CAST(version_number AS VARCHAR)) AS version_id,
       CASE WHEN NOT has_prev THEN 'INITIAL'
            WHEN len(missing_components) < prev_missing THEN 'LATE_ARRIVAL'
            ELSE 'RESTATEMENT' END AS version_type,
       order_date, release_date, gmv_date, purchase_gross_value, gmv_amount, is_gmv_eligible,
       gmv_ineligibility_reason, subsidiary, purchase_status, buyer_id, producer_id, product_id,
       item_quantity, is_complete, missing_components, version_valid_from_ts,
       'gmv_daily__2023-01-20' AS batch_id, current_date AS processing_date, payload_hash,
       CASE WHEN NOT has_prev THEN ['NEW']
            ELSE list_concat(field_reasons, list_filter([
                CASE WHEN prev_subsidiary IS NOT DISTINCT FROM 'UNKNOWN'
                          AND subsidiary IS DISTINCT FROM 'UNKNOWN' THEN 'SUBSIDIARY_ARRIVED_LATE'
                     WHEN subsidiary IS DISTINCT FROM prev_subsidiary THEN 'SUBSIDIARY_RESTATED' END,
                CASE WHEN len(missing_components) < prev_missing THEN 'LATE_COMPONENT_ARRIVED' END],
                lambda x: x IS NOT NULL)) END AS change_reason,
       src_purchase_event_ts, src_product_item_event_ts, src_extra_info_event_ts,
       current_timestamp AS inserted_at, DATE '2023-01-20' AS transaction_date
FROM born
