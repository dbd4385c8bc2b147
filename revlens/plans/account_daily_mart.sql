-- Daily activity per account domain, with the latest snapshot's status and plan at the end of each day.
WITH acct AS (SELECT account_id, lower(regexp_replace(domain, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS domain, lower(regexp_replace(company_name, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS name_key FROM accounts WHERE lower(regexp_replace(domain, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) <> ''),
names AS (SELECT name_key, min(domain) AS domain FROM acct GROUP BY 1 HAVING count(DISTINCT domain) = 1),
people AS (SELECT DISTINCT ON (event_id) *, lower(regexp_replace(distinct_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS person FROM product_events),
rows_of AS (
    SELECT CASE WHEN person LIKE '%@%' THEN nullif(regexp_extract(person, '@[^@]*$'), '')[2:] WHEN starts_with(person, 'user_') THEN replace(person[6:], '_', '.') END AS domain,
           ts::DATE AS day, 'events' AS layer, person,
           event = 'Feature Used' AND coalesce(CASE WHEN json_valid(properties) THEN properties ->> 'feature_action' END, '') IN ('export_failed_error', 'remediation_failed_error') AS error, 0 AS amount
    FROM people
    UNION ALL SELECT nullif(regexp_extract(lower(regexp_replace(email, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '@[^@]*$'), '')[2:], created_at::DATE, 'tickets', NULL, NULL, 0 FROM tickets
    UNION ALL SELECT a.domain, c.charge_date, 'charges', NULL, NULL, CASE WHEN c.status = 'paid' THEN c.amount ELSE 0 END
    FROM (SELECT DISTINCT ON (charge_id) * FROM billing_charges) c JOIN subscriptions s USING (subscription_id) JOIN acct a USING (account_id)
    UNION ALL SELECT domain, call_date::DATE, 'calls', NULL, NULL, 0 FROM sales_calls JOIN names ON name_key = lower(regexp_replace(prospect_company, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))
    UNION ALL SELECT a.domain, d.created_at::DATE, 'deals', NULL, NULL, 0 FROM crm_deals d JOIN acct a USING (account_id)
    UNION ALL SELECT nullif(regexp_extract(lower(regexp_replace(user_data.email, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '@[^@]*$'), '')[2:], (to_timestamp(event_time) AT TIME ZONE 'UTC')::DATE, 'ad_events', NULL, NULL, 0
    FROM (SELECT DISTINCT ON (event_id) * FROM ad_conversions)
    UNION ALL SELECT nullif(regexp_extract(lower(regexp_replace(email, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '@[^@]*$'), '')[2:], touched_at::DATE, 'touches', NULL, NULL, 0 FROM marketing_touches
),
days AS (
    SELECT domain, day, count(*) FILTER (layer = 'events') AS events, count(DISTINCT person) AS people, count(*) FILTER (error) AS errors,
           count(*) FILTER (layer = 'tickets') AS tickets, CAST(sum(amount) AS DECIMAL(18, 2)) AS collected, count(*) FILTER (layer = 'calls') AS calls,
           count(*) FILTER (layer = 'deals') AS deals, count(*) FILTER (layer = 'ad_events') AS ad_events, count(*) FILTER (layer = 'touches') AS touches
    FROM rows_of WHERE domain IN (SELECT domain FROM acct) GROUP BY 1, 2
)
SELECT d.*, s.status, s.plan_type
FROM days d LEFT JOIN LATERAL (
    SELECT x.status, x.plan_type FROM account_snapshots x JOIN acct a USING (account_id)
    WHERE a.domain = d.domain AND x.captured_at < d.day + INTERVAL 1 DAY ORDER BY x.captured_at DESC, x.snapshot_id DESC LIMIT 1
) s ON true
