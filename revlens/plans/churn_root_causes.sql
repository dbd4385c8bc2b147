-- Lost customers with the product errors, urgent tickets and last sales objection before they cancelled.
WITH s AS (SELECT *, started_at + to_days(coalesce(trial_days, 0)) AS bs FROM subscriptions WHERE mrr IS NOT NULL),
paying AS (SELECT * FROM s WHERE mrr > 0 AND bs < TIMESTAMP '2024-07-01' AND (canceled_at IS NULL OR canceled_at > bs)),
lost AS (
    SELECT account_id, max(canceled_at) AS churned_at FROM paying GROUP BY 1
    HAVING bool_and(canceled_at IS NOT NULL AND canceled_at < TIMESTAMP '2024-07-01')
),
sized AS (
    SELECT l.*, (SELECT sum(mrr) FROM s WHERE s.account_id = l.account_id AND s.bs < l.churned_at AND (s.canceled_at IS NULL OR s.canceled_at >= l.churned_at)) AS lost_mrr,
           nullif(lower(regexp_replace(a.domain, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '') AS domain, regexp_replace(lower(regexp_replace(a.company_name, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g') AS name_key
    FROM lost l LEFT JOIN accounts a USING (account_id)
),
e AS (
    SELECT DISTINCT event_id, ts, CASE WHEN p LIKE '%@%' THEN nullif(regexp_extract(p, '@[^@]*$'), '')[2:] WHEN starts_with(p, 'user_') THEN replace(p[6:], '_', '.') END AS domain FROM (SELECT *, lower(regexp_replace(distinct_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS p FROM product_events WHERE event = 'Feature Used')
    WHERE CASE WHEN json_valid(properties) THEN properties ->> 'feature_action' END IN ('export_failed_error', 'remediation_failed_error')
),
t AS (SELECT DISTINCT ticket_id, created_at, nullif(regexp_extract(lower(regexp_replace(email, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '@[^@]*$'), '')[2:] AS domain FROM tickets WHERE priority >= 3),
k AS (SELECT *, regexp_replace(lower(regexp_replace(prospect_company, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g') AS name_key FROM sales_calls),
found AS (
    SELECT z.account_id, z.domain, z.churned_at, CAST(z.lost_mrr AS DECIMAL(18, 2)) AS lost_mrr,
           (SELECT count(*) FROM e WHERE e.domain = z.domain AND e.ts >= z.churned_at - INTERVAL 14 DAY AND e.ts < z.churned_at) AS errors,
           (SELECT count(*) FROM t WHERE t.domain = z.domain AND t.created_at < z.churned_at) AS tickets,
           (SELECT max_by(struct_pack(o := objection_raised), (call_date, call_id)) FROM k WHERE k.name_key = z.name_key AND k.call_date <= z.churned_at).o AS objection
    FROM sized z
)
SELECT *, CASE WHEN errors > 0 OR tickets > 0 THEN 'product' WHEN objection IS NOT NULL THEN 'sales' ELSE 'unknown' END AS cause FROM found
