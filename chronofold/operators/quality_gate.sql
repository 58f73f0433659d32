-- The twelve checks at D = 2023-01-31 and the verdict, one row per check.
WITH cur AS (
    SELECT purchase_id, subsidiary FROM (
        SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY version_number DESC, inserted_at DESC NULLS LAST, version_id DESC NULLS LAST, subsidiary DESC NULLS LAST) AS rn FROM gmv_history
    ) WHERE rn = 1
),
seen AS (SELECT purchase_id, min(transaction_date) AS first_seen FROM gmv_history GROUP BY purchase_id),
per_day AS (
    SELECT transaction_date, count(*) AS n,
           count(*) FILTER (WHERE version_type = 'RESTATEMENT') AS r
    FROM gmv_history
    WHERE transaction_date BETWEEN DATE '2023-01-31' - INTERVAL 30 DAY AND DATE '2023-01-31'
    GROUP BY 1
),
day_s AS (
    SELECT coalesce(sum(n) FILTER (WHERE transaction_date = DATE '2023-01-31'), 0) AS versions,
           coalesce(sum(r) FILTER (WHERE transaction_date = DATE '2023-01-31'), 0) AS restatements,
           avg(n) AS mean
    FROM per_day
),
checks AS (
    SELECT 1 AS ord, 'dq_unique_grain' AS "check", 'BLOCKING' AS severity,
           (SELECT count(*) FROM (SELECT 1 FROM gmv_history GROUP BY purchase_id, version_number HAVING count(*) > 1)) AS violations
    UNION ALL SELECT 2, 'dq_version_gaps', 'BLOCKING',
           (SELECT count(*) FROM (SELECT 1 FROM gmv_history GROUP BY purchase_id HAVING max(version_number) <> count(*)))
    UNION ALL SELECT 3, 'dq_causality', 'BLOCKING',
           (SELECT count(*) FROM gmv_history WHERE transaction_date < CAST(timezone('UTC', version_valid_from_ts) AS DATE))
    UNION ALL SELECT 4, 'dq_amount_valid', 'BLOCKING',
           (SELECT count(*) FROM gmv_history WHERE gmv_amount IS NULL OR gmv_amount < 0)
    UNION ALL SELECT 5, 'dq_ineligible_zero', 'BLOCKING',
           (SELECT count(*) FROM gmv_history WHERE is_gmv_eligible = false AND gmv_amount IS NOT NULL AND gmv_amount <> 0)
    UNION ALL SELECT 6, 'dq_eligible_released', 'BLOCKING',
           (SELECT count(*) FROM gmv_history WHERE is_gmv_eligible = true AND release_date IS NULL)
    UNION ALL SELECT 7, 'dq_subsidiary_present', 'BLOCKING',
           (SELECT count(*) FROM gmv_history WHERE subsidiary IS NULL)
    UNION ALL SELECT 8, 'dq_no_future_partition', 'BLOCKING',
           (SELECT count(*) FROM gmv_history WHERE transaction_date > DATE '2023-01-31')
    UNION ALL SELECT 9, 'dq_complete_has_value', 'WARNING',
           (SELECT count(*) FROM gmv_history WHERE is_complete = true AND purchase_gross_value IS NULL)
    UNION ALL SELECT 10, 'dq_unknown_sla', 'WARNING',
           (SELECT count(*) FROM cur JOIN seen USING (purchase_id)
            WHERE cur.subsidiary = 'UNKNOWN' AND seen.first_seen < DATE '2023-01-31' - INTERVAL 7 DAY)
    UNION ALL SELECT 11, 'dq_volume_spike', 'WARNING',
           (SELECT CASE WHEN mean > 0 AND versions > 5.0 * mean THEN 1 ELSE 0 END FROM day_s)
    UNION ALL SELECT 12, 'dq_restatement_rate', 'WARNING',
           (SELECT CASE WHEN versions >= 10 AND restatements >= 0.5 * versions THEN 1 ELSE 0 END FROM day_s)
)
SELECT "check", severity, violations::BIGINT AS violations, violations = 0 AS ok FROM (
    SELECT * FROM checks
    UNION ALL
    SELECT 13, 'gate', 'BLOCKING', (SELECT count(*) FROM checks WHERE severity = 'BLOCKING' AND violations > 0)
) ORDER BY ord
