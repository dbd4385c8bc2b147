-- Latency alerts with more than five alerts of the account in the trailing seven days.
WITH a AS (
    SELECT DISTINCT event_id, (CASE WHEN lower(regexp_replace(distinct_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) LIKE '%@%' THEN regexp_extract(lower(regexp_replace(distinct_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '@([^@]*)$', 1) WHEN starts_with(lower(regexp_replace(distinct_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), 'user_') THEN replace(substr(lower(regexp_replace(distinct_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), 6), '_', '.') END) AS domain, ts FROM product_events
    WHERE event = 'Feature Used' AND (CASE WHEN (json_valid(properties) AND json_type(properties) = 'OBJECT') AND json_type(properties, '$."feature_action"') = 'VARCHAR' THEN json_extract_string(properties, '$."feature_action"') END) = 'latency_alert'
), c AS (
    SELECT domain, event_id, ts,
           count(*) OVER (PARTITION BY domain ORDER BY ts RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND CURRENT ROW) AS n,
           count(*) OVER (PARTITION BY domain ORDER BY ts RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING) AS edge
    FROM a WHERE domain IS NOT NULL
)
SELECT domain, event_id, ts AS alert_at, CAST(n - edge AS BIGINT) AS alerts_in_window FROM c WHERE n - edge > 5
