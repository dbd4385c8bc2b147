-- Weekly signup cohorts: share converting to paid and share clicking an upgrade prompt after signup.
WITH e AS (
    SELECT * FROM (SELECT lower(regexp_replace(distinct_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS p, event, ts, properties FROM product_events) WHERE p <> 'anonymous'
),
su AS (SELECT p, min(ts) AS signup FROM e WHERE event = 'User Signed Up' GROUP BY p),
flags AS (
    SELECT su.p, CAST(date_trunc('week', su.signup) AS DATE) AS cohort_week,
           EXISTS (SELECT 1 FROM e WHERE e.p = su.p AND e.event = 'Subscription Started' AND e.ts >= su.signup) AS converted,
           EXISTS (SELECT 1 FROM e WHERE e.p = su.p AND e.event = 'Upgrade Prompt Clicked' AND e.ts >= su.signup) AS pql
    FROM su
)
SELECT cohort_week, count(*) AS signups, count(*) FILTER (WHERE converted) AS converted,
       CAST(count(*) FILTER (WHERE converted) AS DOUBLE) / count(*) AS conversion_rate,
       count(*) FILTER (WHERE pql) AS pqls, CAST(count(*) FILTER (WHERE pql) AS DOUBLE) / count(*) AS pql_rate
FROM flags GROUP BY cohort_week
