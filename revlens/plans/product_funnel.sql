-- Ordered funnel: signed up, onboarding completed, upgrade prompt clicked, subscription started.
WITH e AS (SELECT lower(regexp_replace(distinct_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS p, event, ts FROM product_events WHERE lower(regexp_replace(distinct_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) <> 'anonymous'),
s1 AS (SELECT p, min(ts) AS t FROM e WHERE event = 'User Signed Up' GROUP BY p),
s2 AS (SELECT e.p, min(e.ts) AS t FROM e JOIN s1 ON e.p = s1.p AND e.ts >= s1.t WHERE e.event = 'Onboarding Completed' GROUP BY e.p),
s3 AS (SELECT e.p, min(e.ts) AS t FROM e JOIN s2 ON e.p = s2.p AND e.ts >= s2.t WHERE e.event = 'Upgrade Prompt Clicked' GROUP BY e.p),
s4 AS (SELECT e.p, min(e.ts) AS t FROM e JOIN s3 ON e.p = s3.p AND e.ts >= s3.t WHERE e.event = 'Subscription Started' GROUP BY e.p),
c AS (
    SELECT 1 AS step, 'User Signed Up' AS event, (SELECT count(*) FROM s1) AS people
    UNION ALL SELECT 2, 'Onboarding Completed', (SELECT count(*) FROM s2)
    UNION ALL SELECT 3, 'Upgrade Prompt Clicked', (SELECT count(*) FROM s3)
    UNION ALL SELECT 4, 'Subscription Started', (SELECT count(*) FROM s4)
)
SELECT CAST(step AS INTEGER) AS step, event, people,
       CASE WHEN coalesce(lag(people) OVER (ORDER BY step), people) = 0 THEN NULL
            ELSE people / coalesce(lag(people) OVER (ORDER BY step), people) END AS rate_from_previous,
       CASE WHEN first_value(people) OVER (ORDER BY step) = 0 THEN NULL ELSE people / first_value(people) OVER (ORDER BY step) END AS rate_from_first
FROM c
