-- Ordered ad funnel: people reaching each step at or after reaching the one before.
WITH e AS (
    SELECT p, event_name, event_time AS t FROM (SELECT lower(regexp_replace(user_data.email, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS p, event_name, event_time FROM ad_conversions)
    WHERE p IS NOT NULL AND p <> ''
),
s1 AS (SELECT p, min(t) AS t FROM e WHERE event_name = 'ViewContent' GROUP BY p),
s2 AS (SELECT e.p, min(e.t) AS t FROM e JOIN s1 ON e.p = s1.p AND e.t >= s1.t WHERE e.event_name = 'Lead' GROUP BY e.p),
s3 AS (SELECT e.p, min(e.t) AS t FROM e JOIN s2 ON e.p = s2.p AND e.t >= s2.t WHERE e.event_name = 'CompleteRegistration' GROUP BY e.p),
s4 AS (SELECT e.p, min(e.t) AS t FROM e JOIN s3 ON e.p = s3.p AND e.t >= s3.t WHERE e.event_name = 'StartTrial' GROUP BY e.p),
s5 AS (SELECT e.p, min(e.t) AS t FROM e JOIN s4 ON e.p = s4.p AND e.t >= s4.t WHERE e.event_name = 'Subscribe' GROUP BY e.p),
s6 AS (SELECT e.p, min(e.t) AS t FROM e JOIN s5 ON e.p = s5.p AND e.t >= s5.t WHERE e.event_name = 'Purchase' GROUP BY e.p),
c(step, event, people) AS (
    SELECT 1, 'ViewContent', (SELECT count(*) FROM s1)
    UNION ALL SELECT 2, 'Lead', (SELECT count(*) FROM s2)
    UNION ALL SELECT 3, 'CompleteRegistration', (SELECT count(*) FROM s3)
    UNION ALL SELECT 4, 'StartTrial', (SELECT count(*) FROM s4)
    UNION ALL SELECT 5, 'Subscribe', (SELECT count(*) FROM s5)
    UNION ALL SELECT 6, 'Purchase', (SELECT count(*) FROM s6)
)
SELECT CAST(step AS INTEGER) AS step, event, people,
       CASE WHEN coalesce(lag(people) OVER (ORDER BY step), people) = 0 THEN NULL
            ELSE people / coalesce(lag(people) OVER (ORDER BY step), people) END AS rate_from_previous,
       CASE WHEN first_value(people) OVER (ORDER BY step) = 0 THEN NULL ELSE people / first_value(people) OVER (ORDER BY step) END AS rate_from_first
FROM c
