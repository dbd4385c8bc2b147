-- Customers (speaking account row per normalised domain, stage active/at_risk/won)
-- with error events in the 14 days before 2024-07-01 or tickets of priority >= 3,
-- one row per distinct objection of the sales calls naming the company.
WITH acc AS (
    SELECT *, lower(regexp_replace(domain, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS dkey
    FROM accounts
), spk AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY dkey ORDER BY updated_at DESC, account_id DESC) AS rn
        FROM acc WHERE dkey IS NOT NULL AND dkey <> ''
    ) WHERE rn = 1
), cust AS (
    SELECT dkey AS domain, company_name, lifecycle_stage,
           regexp_replace(lower(regexp_replace(company_name, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g') AS name_key
    FROM spk WHERE lifecycle_stage IN ('active', 'at_risk', 'won')
), ev AS (
    SELECT event_id, lower(regexp_replace(distinct_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS d
    FROM product_events
    WHERE event = 'Feature Used'
      AND ts >= TIMESTAMP '2024-06-17' AND ts < TIMESTAMP '2024-07-01'
      AND json_valid(properties)
      AND json_type(properties, '$.feature_action') = 'VARCHAR'
      AND json_extract_string(properties, '$.feature_action') IN ('export_failed_error', 'remediation_failed_error')
), errs AS (
    SELECT CASE WHEN d LIKE '%@%' THEN regexp_extract(d, '@([^@]*)$', 1)
                WHEN starts_with(d, 'user_') THEN replace(substr(d, 6), '_', '.') END AS domain,
           count(DISTINCT event_id) AS errors
    FROM ev GROUP BY 1
), tix AS (
    SELECT regexp_extract(lower(regexp_replace(email, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '@([^@]*)$', 1) AS domain,
           count(DISTINCT ticket_id) AS tickets
    FROM tickets
    WHERE priority >= 3 AND created_at < TIMESTAMP '2024-07-01'
      AND lower(regexp_replace(email, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) LIKE '%@%'
    GROUP BY 1
), calls AS (
    SELECT DISTINCT regexp_replace(lower(regexp_replace(prospect_company, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g') AS name_key,
           objection_raised AS objection
    FROM sales_calls
), flagged AS (
    SELECT c.domain, c.company_name, c.lifecycle_stage, c.name_key,
           CAST(coalesce(e.errors, 0) AS BIGINT) AS errors,
           CAST(coalesce(t.tickets, 0) AS BIGINT) AS tickets
    FROM cust c LEFT JOIN errs e ON e.domain = c.domain LEFT JOIN tix t ON t.domain = c.domain
    WHERE coalesce(e.errors, 0) > 0 OR coalesce(t.tickets, 0) > 0
)
SELECT f.domain, f.company_name, f.lifecycle_stage, f.errors, f.tickets, k.objection
FROM flagged f LEFT JOIN calls k ON k.name_key = f.name_key
