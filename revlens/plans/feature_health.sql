-- Uses, error rate and exact median / p95 load time per feature category.
WITH u AS (
    SELECT DISTINCT event_id, (CASE WHEN (json_valid(properties) AND json_type(properties) = 'OBJECT') AND json_type(properties, '$."feature_category"') = 'VARCHAR' THEN json_extract_string(properties, '$."feature_category"') END) AS cat, (CASE WHEN (json_valid(properties) AND json_type(properties) = 'OBJECT') AND json_type(properties, '$."feature_action"') = 'VARCHAR' THEN json_extract_string(properties, '$."feature_action"') END) AS act,
           (CASE WHEN (json_valid(properties) AND json_type(properties) = 'OBJECT') AND json_type(properties, '$."load_time_ms"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(properties, '$."load_time_ms"') AS BIGINT) END) AS ms
    FROM product_events WHERE event = 'Feature Used'
)
SELECT cat AS feature_category, count(*) AS uses,
       count(*) FILTER (WHERE act IN ('export_failed_error', 'remediation_failed_error')) AS errors,
       count(*) FILTER (WHERE act IN ('export_failed_error', 'remediation_failed_error')) / count(*) AS error_rate,
       quantile_cont(CAST(ms AS DOUBLE), 0.5) AS median_load_ms, quantile_cont(CAST(ms AS DOUBLE), 0.95) AS p95_load_ms
FROM u WHERE cat IS NOT NULL GROUP BY cat
