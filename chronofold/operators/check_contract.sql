-- The stored history against its 29-column contract and two structural rules.
WITH expected(pos, name, type) AS (
    -- The contract's columns in order, with their types as DuckDB names them.
    VALUES
        (1, 'purchase_id', 'BIGINT'),
        (2, 'version_number', 'INTEGER'),
        (3, 'version_id', 'VARCHAR'),
        (4, 'version_type', 'VARCHAR'),
        (5, 'order_date', 'DATE'),
        (6, 'release_date', 'DATE'),
        (7, 'gmv_date', 'DATE'),
        (8, 'purchase_gross_value', 'DECIMAL(18,2)'),
        (9, 'gmv_amount', 'DECIMAL(18,2)'),
        (10, 'is_gmv_eligible', 'BOOLEAN'),
        (11, 'gmv_ineligibility_reason', 'VARCHAR'),
        (12, 'subsidiary', 'VARCHAR'),
        (13, 'purchase_status', 'VARCHAR'),
        (14, 'buyer_id', 'BIGINT'),
        (15, 'producer_id', 'BIGINT'),
        (16, 'product_id', 'BIGINT'),
        (17, 'item_quantity', 'INTEGER'),
        (18, 'is_complete', 'BOOLEAN'),
        (19, 'missing_components', 'VARCHAR[]'),
        (20, 'version_valid_from_ts', 'TIMESTAMP WITH TIME ZONE'),
        (21, 'batch_id', 'VARCHAR'),
        (22, 'processing_date', 'DATE'),
        (23, 'payload_hash', 'VARCHAR'),
        (24, 'change_reason', 'VARCHAR[]'),
        (25, 'src_purchase_event_ts', 'TIMESTAMP WITH TIME ZONE'),
        (26, 'src_product_item_event_ts', 'TIMESTAMP WITH TIME ZONE'),
        (27, 'src_extra_info_event_ts', 'TIMESTAMP WITH TIME ZONE'),
        (28, 'inserted_at', 'TIMESTAMP WITH TIME ZONE'),
        (29, 'transaction_date', 'DATE')
),
actual AS (
    SELECT row_number() OVER () AS pos, column_name AS name, column_type AS type
    FROM (DESCRIBE SELECT * FROM gmv_history)
),
schema_violations AS (
    SELECT (SELECT count(*) FROM expected e LEFT JOIN actual a ON a.pos = e.pos
            WHERE a.name IS DISTINCT FROM e.name OR a.type IS DISTINCT FROM e.type)
         + (SELECT count(*) FROM actual WHERE name NOT IN (SELECT name FROM expected)) AS v
)
SELECT 'schema' AS rule, v AS violations, v = 0 AS ok FROM schema_violations
UNION ALL
SELECT 'gmv_date_is_release_date', count(*) FILTER (WHERE gmv_date IS DISTINCT FROM release_date),
       count(*) FILTER (WHERE gmv_date IS DISTINCT FROM release_date) = 0
FROM gmv_history
UNION ALL
SELECT 'first_version_initial', count(*) FILTER (WHERE version_number = 1 AND version_type IS DISTINCT FROM 'INITIAL'),
       count(*) FILTER (WHERE version_number = 1 AND version_type IS DISTINCT FROM 'INITIAL') = 0
FROM gmv_history
