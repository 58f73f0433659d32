-- Whole GMV version history from the three feeds, computed by brute force:
-- every (purchase, day) a feed touched is joined to all of that purchase's
-- events up to the day, and each feed's winner is ranked directly.
WITH touched AS (
    SELECT purchase_id, transaction_date AS day FROM purchase_events WHERE purchase_id IS NOT NULL
    UNION
    SELECT purchase_id, transaction_date FROM item_events WHERE purchase_id IS NOT NULL
    UNION
    SELECT purchase_id, transaction_date FROM extra_info_events WHERE purchase_id IS NOT NULL
),
header AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT t.day, p.*, row_number() OVER (
            PARTITION BY t.purchase_id, t.day ORDER BY
            p.transaction_datetime DESC NULLS LAST, p.transaction_date DESC NULLS LAST,
            p.buyer_id DESC NULLS LAST, p.prod_item_id DESC NULLS LAST, p.order_date DESC NULLS LAST,
            p.release_date DESC NULLS LAST, p.producer_id DESC NULLS LAST,
            p.purchase_partition DESC NULLS LAST, p.prod_item_partition DESC NULLS LAST,
            p.purchase_total_value DESC NULLS LAST, p.purchase_status DESC NULLS LAST) AS rn
        FROM touched t JOIN purchase_events p
          ON p.purchase_id = t.purchase_id AND p.transaction_date <= t.day
    ) WHERE rn = 1
),
item AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT t.day, i.*, row_number() OVER (
            PARTITION BY t.purchase_id, t.day ORDER BY
            i.transaction_datetime DESC NULLS LAST, i.transaction_date DESC NULLS LAST,
            i.prod_item_id DESC NULLS LAST, i.prod_item_partition DESC NULLS LAST,
            i.product_id DESC NULLS LAST, i.item_quantity DESC NULLS LAST,
            i.purchase_value DESC NULLS LAST) AS rn
        FROM touched t JOIN item_events i
          ON i.purchase_id = t.purchase_id AND i.transaction_date <= t.day
    ) WHERE rn = 1
),
extra AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT t.day, e.*, row_number() OVER (
            PARTITION BY t.purchase_id, t.day ORDER BY
            e.transaction_datetime DESC NULLS LAST, e.transaction_date DESC NULLS LAST,
            e.purchase_partition DESC NULLS LAST, e.subsidiary DESC NULLS LAST) AS rn
        FROM touched t JOIN extra_info_events e
          ON e.purchase_id = t.purchase_id AND e.transaction_date <= t.day
    ) WHERE rn = 1
),
src AS (
    SELECT h.purchase_id, h.day, h.order_date, h.release_date, h.purchase_status, h.buyer_id,
           h.producer_id, h.transaction_datetime AS src_purchase_event_ts,
           i.product_id, i.item_quantity,
           TRY_CAST(CAST(i.purchase_value AS VARCHAR) AS DECIMAL(18, 2)) AS purchase_gross_value,
           i.transaction_datetime AS src_product_item_event_ts,
           e.subsidiary AS raw_subsidiary, e.transaction_datetime AS src_extra_info_event_ts,
           h.release_date IS NOT NULL AND h.purchase_status IS NOT NULL
               AND h.purchase_status NOT IN ('CANCELADA', 'REEMBOLSADA') AS eligible,
           list_filter([CASE WHEN i.transaction_datetime IS NULL THEN 'product_item' END,
                        CASE WHEN e.transaction_datetime IS NULL THEN 'purchase_extra_info' END],
                       lambda x: x IS NOT NULL) AS missing_components
    FROM header h
    LEFT JOIN item i ON i.purchase_id = h.purchase_id AND i.day = h.day
    LEFT JOIN extra e ON e.purchase_id = h.purchase_id AND e.day = h.day
),
facts AS (
    SELECT purchase_id, day, order_date, release_date, release_date AS gmv_date,
           purchase_gross_value,
           CASE WHEN eligible AND purchase_gross_value IS NOT NULL THEN purchase_gross_value
                ELSE CAST(0 AS DECIMAL(18, 2)) END AS gmv_amount,
           eligible AS is_gmv_eligible,
           CASE WHEN purchase_status IN ('CANCELADA', 'REEMBOLSADA') THEN purchase_status
                WHEN release_date IS NULL THEN 'NOT_RELEASED'
                WHEN purchase_status IS NULL THEN 'STATUS_UNKNOWN' END AS gmv_ineligibility_reason,
           coalesce(raw_subsidiary, 'UNKNOWN') AS subsidiary, purchase_status, buyer_id,
           producer_id, product_id, item_quantity,
           len(missing_components) = 0 AS is_complete, missing_components,
           greatest(src_purchase_event_ts, src_product_item_event_ts, src_extra_info_event_ts)
               AS version_valid_from_ts,
           src_purchase_event_ts, src_product_item_event_ts, src_extra_info_event_ts
    FROM src
),
hashed AS (
    SELECT *, sha256(concat_ws('|',
        coalesce(CAST(order_date AS VARCHAR), '<null>'),
        coalesce(CAST(release_date AS VARCHAR), '<null>'),
        coalesce(CAST(gmv_date AS VARCHAR), '<null>'),
        coalesce(purchase_status, '<null>'),
        coalesce(CAST(buyer_id AS VARCHAR), '<null>'),
        coalesce(CAST(producer_id AS VARCHAR), '<null>'),
        coalesce(CAST(product_id AS VARCHAR), '<null>'),
        coalesce(CAST(item_quantity AS VARCHAR), '<null>'),
        coalesce(CAST(purchase_gross_value AS VARCHAR), '<null>'),
        coalesce(subsidiary, '<null>'),
        coalesce(CAST(is_gmv_eligible AS VARCHAR), '<null>'),
        coalesce(CAST(gmv_amount AS VARCHAR), '<null>'))) AS payload_hash
    FROM facts
),
marked AS (
    SELECT *,
        row_number() OVER w AS first_rank,
        lag(order_date) OVER w AS c_order_date, lag(release_date) OVER w AS c_release_date,
        lag(gmv_date) OVER w AS c_gmv_date, lag(purchase_status) OVER w AS c_purchase_status,
        lag(buyer_id) OVER w AS c_buyer_id, lag(producer_id) OVER w AS c_producer_id,
        lag(product_id) OVER w AS c_product_id, lag(item_quantity) OVER w AS c_item_quantity,
        lag(purchase_gross_value) OVER w AS c_purchase_gross_value,
        lag(subsidiary) OVER w AS c_subsidiary, lag(is_gmv_eligible) OVER w AS c_is_gmv_eligible,
        lag(gmv_amount) OVER w AS c_gmv_amount
    FROM hashed
    WINDOW w AS (PARTITION BY purchase_id ORDER BY day)
),
kept AS (
    SELECT * FROM marked
    WHERE first_rank = 1
       OR order_date IS DISTINCT FROM c_order_date OR release_date IS DISTINCT FROM c_release_date
       OR gmv_date IS DISTINCT FROM c_gmv_date OR purchase_status IS DISTINCT FROM c_purchase_status
       OR buyer_id IS DISTINCT FROM c_buyer_id OR producer_id IS DISTINCT FROM c_producer_id
       OR product_id IS DISTINCT FROM c_product_id OR item_quantity IS DISTINCT FROM c_item_quantity
       OR purchase_gross_value IS DISTINCT FROM c_purchase_gross_value
       OR subsidiary IS DISTINCT FROM c_subsidiary OR is_gmv_eligible IS DISTINCT FROM c_is_gmv_eligible
       OR gmv_amount IS DISTINCT FROM c_gmv_amount
),
numbered AS (
    SELECT *,
        CAST(row_number() OVER w AS INTEGER) AS version_number,
        lag(order_date) OVER w AS v_order_date, lag(release_date) OVER w AS v_release_date,
        lag(purchase_status) OVER w AS v_purchase_status, lag(buyer_id) OVER w AS v_buyer_id,
        lag(producer_id) OVER w AS v_producer_id, lag(product_id) OVER w AS v_product_id,
        lag(item_quantity) OVER w AS v_item_quantity,
        lag(purchase_gross_value) OVER w AS v_purchase_gross_value,
        lag(subsidiary) OVER w AS v_subsidiary, lag(missing_components) OVER w AS v_missing
    FROM kept
    WINDOW w AS (PARTITION BY purchase_id ORDER BY day)
)
SELECT
    purchase_id, version_number,
    sha256(CAST(purchase_id AS VARCHAR) || '|' || CAST(version_number AS VARCHAR)) AS version_id,
    CASE WHEN version_number = 1 THEN 'INITIAL'
         WHEN len(missing_components) < coalesce(len(v_missing), 2147483647) THEN 'LATE_ARRIVAL'
         ELSE 'RESTATEMENT' END AS version_type,
    order_date, release_date, gmv_date, purchase_gross_value, gmv_amount, is_gmv_eligible,
    gmv_ineligibility_reason, subsidiary, purchase_status, buyer_id, producer_id, product_id,
    item_quantity, is_complete, missing_components, version_valid_from_ts,
    'gmv_daily__' || strftime(day, '%Y-%m-%d') AS batch_id,
    current_date AS processing_date,
    payload_hash,
    CASE WHEN version_number = 1 THEN ['NEW']
         ELSE list_filter([
            CASE WHEN release_date IS DISTINCT FROM v_release_date THEN 'RELEASE_DATE_CHANGED' END,
            CASE WHEN order_date IS DISTINCT FROM v_order_date THEN 'ORDER_DATE_CHANGED' END,
            CASE WHEN purchase_status IS DISTINCT FROM v_purchase_status THEN 'STATUS_CHANGED' END,
            CASE WHEN purchase_gross_value IS DISTINCT FROM v_purchase_gross_value THEN 'VALUE_CORRECTED' END,
            CASE WHEN item_quantity IS DISTINCT FROM v_item_quantity THEN 'QUANTITY_CORRECTED' END,
            CASE WHEN buyer_id IS DISTINCT FROM v_buyer_id THEN 'BUYER_CHANGED' END,
            CASE WHEN producer_id IS DISTINCT FROM v_producer_id THEN 'PRODUCER_CHANGED' END,
            CASE WHEN product_id IS DISTINCT FROM v_product_id THEN 'PRODUCT_CHANGED' END,
            CASE WHEN v_subsidiary IS NOT DISTINCT FROM 'UNKNOWN'
                      AND subsidiary IS DISTINCT FROM 'UNKNOWN' THEN 'SUBSIDIARY_ARRIVED_LATE'
                 WHEN subsidiary IS DISTINCT FROM v_subsidiary THEN 'SUBSIDIARY_RESTATED' END,
            CASE WHEN len(missing_components) < coalesce(len(v_missing), 2147483647)
                 THEN 'LATE_COMPONENT_ARRIVED' END], lambda x: x IS NOT NULL) END AS change_reason,
    src_purchase_event_ts, src_product_item_event_ts, src_extra_info_event_ts,
    current_timestamp AS inserted_at,
    day AS transaction_date
FROM numbered
