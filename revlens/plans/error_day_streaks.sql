-- Runs of at least 14 consecutive days with product errors per account domain.
WITH d AS (
    SELECT DISTINCT (CASE WHEN lower(regexp_replace(distinct_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) LIKE '%@%' THEN regexp_extract(lower(regexp_replace(distinct_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '@([^@]*)$', 1) WHEN starts_with(lower(regexp_replace(distinct_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), 'user_') THEN replace(substr(lower(regexp_replace(distinct_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), 6), '_', '.') END) AS domain, CAST(ts AS DATE) AS day FROM product_events
    WHERE event = 'Feature Used' AND (CASE WHEN (json_valid(properties) AND json_type(properties) = 'OBJECT') AND json_type(properties, '$."feature_action"') = 'VARCHAR' THEN json_extract_string(properties, '$."feature_action"') END) IN ('export_failed_error', 'remediation_failed_error')
), g AS (
    SELECT domain, day, day - CAST(row_number() OVER (PARTITION BY domain ORDER BY day) AS INTEGER) AS anchor
    FROM d WHERE domain IS NOT NULL
)
SELECT domain, min(day) AS first_day, max(day) AS last_day, count(*) AS days
FROM g GROUP BY domain, anchor HAVING count(*) >= 14
