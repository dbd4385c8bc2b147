-- Days from each person's first MQL signal to the next SQL signal in the product.
WITH e AS (
    SELECT * FROM (SELECT lower(regexp_replace(distinct_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS p, event, ts, properties FROM product_events) WHERE p <> 'anonymous'
),
firsts AS (
    SELECT p, min(ts) FILTER (WHERE event = 'User Signed Up') AS first_lead_at,
           min(ts) FILTER (WHERE event = 'Onboarding Completed') AS first_mql_at
    FROM e GROUP BY p
), withsql AS (
    SELECT f.p, f.first_lead_at, f.first_mql_at,
           (SELECT min(x.ts) FROM e x WHERE x.p = f.p AND x.event = 'Upgrade Prompt Clicked' AND x.ts >= f.first_mql_at) AS sql_at
    FROM firsts f WHERE f.first_mql_at IS NOT NULL
)
SELECT p AS distinct_id, first_lead_at, first_mql_at, sql_at,
       (epoch(sql_at) - epoch(first_mql_at)) / 86400.0 AS days_mql_to_sql
FROM withsql
