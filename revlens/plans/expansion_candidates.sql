-- Customers active on 20+ of the last 30 days whose sales calls carried a buying signal.
WITH spk AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY dkey ORDER BY updated_at DESC, account_id DESC) AS rn
        FROM (SELECT *, lower(regexp_replace(domain, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS dkey FROM accounts) WHERE dkey IS NOT NULL AND dkey <> ''
    ) WHERE rn = 1
), cust AS (
    SELECT dkey AS domain, company_name, regexp_replace(lower(regexp_replace(company_name, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g') AS name_key
    FROM spk WHERE lifecycle_stage IN ('active', 'at_risk', 'won')
), days AS (
    SELECT CASE WHEN d LIKE '%@%' THEN regexp_extract(d, '@([^@]*)$', 1) WHEN starts_with(d, 'user_') THEN replace(substr(d, 6), '_', '.') END AS domain, count(DISTINCT CAST(ts AS DATE)) AS active_days
    FROM (SELECT lower(regexp_replace(distinct_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS d, ts FROM product_events
          WHERE ts >= TIMESTAMP '2024-06-01' AND ts < TIMESTAMP '2024-07-01')
    GROUP BY 1
), sig AS (
    SELECT regexp_replace(lower(regexp_replace(prospect_company, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g') AS name_key, count(*) AS signal_calls
    FROM sales_calls WHERE buying_signal IS NOT NULL GROUP BY 1
)
SELECT c.domain, c.company_name, d.active_days, s.signal_calls
FROM cust c JOIN days d ON d.domain = c.domain JOIN sig s ON s.name_key = c.name_key
WHERE d.active_days >= 20 AND s.signal_calls >= 1
