-- Engagement segment of every account domain with events before 2024-07-01.
WITH e AS (
    SELECT (CASE WHEN lower(regexp_replace(distinct_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) LIKE '%@%' THEN regexp_extract(lower(regexp_replace(distinct_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '@([^@]*)$', 1) WHEN starts_with(lower(regexp_replace(distinct_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), 'user_') THEN replace(substr(lower(regexp_replace(distinct_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), 6), '_', '.') END) AS domain, ts, event, properties FROM product_events WHERE ts < TIMESTAMP '2024-07-01'
), per AS (
    SELECT domain, min(ts) AS first_seen, max(ts) AS last_seen,
           bool_or(event = 'Feature Used' AND ts >= TIMESTAMP '2024-06-17'
                   AND coalesce((CASE WHEN (json_valid(properties) AND json_type(properties) = 'OBJECT') AND json_type(properties, '$."feature_action"') = 'VARCHAR' THEN json_extract_string(properties, '$."feature_action"') END) IN ('export_failed_error', 'remediation_failed_error'), false)) AS risk
    FROM e WHERE domain IS NOT NULL GROUP BY domain
)
SELECT domain, first_seen, last_seen,
       CASE WHEN TIMESTAMP '2024-07-01' - last_seen >= INTERVAL 45 DAY THEN 'ghost'
            WHEN TIMESTAMP '2024-07-01' - last_seen >= INTERVAL 10 DAY THEN 'stalled'
            WHEN first_seen >= TIMESTAMP '2024-06-30' THEN 'new'
            WHEN risk THEN 'at_risk' ELSE 'healthy' END AS segment
FROM per
