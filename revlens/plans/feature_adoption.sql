-- Daily active people overall and per feature, with each feature's share of the day's active people.
WITH e AS (
    SELECT * FROM (SELECT lower(regexp_replace(distinct_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS p, event, ts, properties FROM product_events) WHERE p <> 'anonymous'
),
daily AS (SELECT CAST(ts AS DATE) AS activity_date, count(DISTINCT p) AS users FROM e GROUP BY 1),
feat AS (
    SELECT CAST(ts AS DATE) AS activity_date, p,
           coalesce((CASE WHEN (json_valid(properties) AND json_type(properties) = 'OBJECT') AND json_type(properties, '$."feature_name"') = 'VARCHAR' THEN json_extract_string(properties, '$."feature_name"') END), (CASE WHEN (json_valid(properties) AND json_type(properties) = 'OBJECT') AND json_type(properties, '$."feature_category"') = 'VARCHAR' THEN json_extract_string(properties, '$."feature_category"') END) || '_' || (CASE WHEN (json_valid(properties) AND json_type(properties) = 'OBJECT') AND json_type(properties, '$."feature_action"') = 'VARCHAR' THEN json_extract_string(properties, '$."feature_action"') END)) AS feature
    FROM e WHERE event = 'Feature Used'
), per AS (
    SELECT activity_date, feature, count(DISTINCT p) AS users FROM feat WHERE feature IS NOT NULL GROUP BY 1, 2
)
SELECT activity_date, CAST(NULL AS VARCHAR) AS feature, users, 1.0 AS share FROM daily
UNION ALL
SELECT f.activity_date, f.feature, f.users, CAST(f.users AS DOUBLE) / d.users AS share
FROM per f JOIN daily d USING (activity_date)
