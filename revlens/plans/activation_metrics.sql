-- Weekly signup cohorts: onboarding, activation within 7 days and median minutes to the first report.
WITH e AS (
    SELECT * FROM (SELECT lower(regexp_replace(distinct_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS p, event, ts, properties FROM product_events) WHERE p <> 'anonymous'
),
su AS (SELECT p, min(ts) AS signup FROM e WHERE event = 'User Signed Up' GROUP BY p),
flags AS (
    SELECT su.p, CAST(date_trunc('week', su.signup) AS DATE) AS cohort_week,
           EXISTS (SELECT 1 FROM e WHERE e.p = su.p AND e.event = 'Onboarding Completed' AND e.ts >= su.signup) AS onboarded,
           EXISTS (SELECT 1 FROM e WHERE e.p = su.p AND e.event = 'Feature Used' AND e.ts >= su.signup
                   AND e.ts <= su.signup + INTERVAL 7 DAY AND (CASE WHEN (json_valid(e.properties) AND json_type(e.properties) = 'OBJECT') AND json_type(e.properties, '$."feature_action"') = 'VARCHAR' THEN json_extract_string(e.properties, '$."feature_action"') END) IN ('connect_aws', 'connect_gcp')) AS activated,
           (SELECT (epoch(min(e.ts)) - epoch(su.signup)) / 60.0 FROM e WHERE e.p = su.p AND e.event = 'Report Generated' AND e.ts >= su.signup) AS minutes
    FROM su
)
SELECT cohort_week, count(*) AS signups, count(*) FILTER (WHERE onboarded) AS onboarded,
       CAST(count(*) FILTER (WHERE onboarded) AS DOUBLE) / count(*) AS onboarding_rate,
       count(*) FILTER (WHERE activated) AS activated, CAST(count(*) FILTER (WHERE activated) AS DOUBLE) / count(*) AS activation_rate,
       median(minutes) AS median_minutes_to_report
FROM flags GROUP BY cohort_week
