-- Valid product events, one per event id, with typed feature fields.
WITH v AS (
    SELECT * FROM product_events
    WHERE (properties IS NULL OR (json_valid(properties) AND json_type(properties) = 'OBJECT'))
      AND regexp_replace(distinct_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> ''
), one AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at DESC, properties ASC NULLS FIRST) AS rn FROM v)
    WHERE rn = 1
)
SELECT event_id, distinct_id, event, ts, received_at, properties, (CASE WHEN (json_valid(properties) AND json_type(properties) = 'OBJECT') AND json_type(properties, '$."feature_category"') = 'VARCHAR' THEN json_extract_string(properties, '$."feature_category"') END) AS feature_category,
       (CASE WHEN (json_valid(properties) AND json_type(properties) = 'OBJECT') AND json_type(properties, '$."feature_action"') = 'VARCHAR' THEN json_extract_string(properties, '$."feature_action"') END) AS feature_action, (CASE WHEN (json_valid(properties) AND json_type(properties) = 'OBJECT') AND json_type(properties, '$."load_time_ms"') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(properties, '$."load_time_ms"') AS BIGINT) END) AS load_time_ms
FROM one
