-- Company table after loading rows before 2024 and upserting later rows by normalised domain.

WITH v AS (SELECT * FROM (SELECT *, lower(regexp_replace(domain, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS k FROM accounts) WHERE k IS NOT NULL AND k <> ''),
o AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY updated_at DESC, account_id DESC) AS rn
                   FROM v WHERE updated_at < TIMESTAMP '2024-01-01') WHERE rn = 1
), n AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY updated_at DESC, account_id DESC) AS rn
                   FROM v WHERE updated_at >= TIMESTAMP '2024-01-01') WHERE rn = 1
)
SELECT coalesce(n.k, o.k) AS domain,
       CASE WHEN o.k IS NOT NULL THEN o.account_id ELSE n.account_id END AS account_id,
       CASE WHEN n.k IS NOT NULL THEN n.company_name ELSE o.company_name END AS company_name,
       CASE WHEN n.k IS NOT NULL THEN n.industry ELSE o.industry END AS industry,
       CASE WHEN n.k IS NOT NULL THEN n.employee_count ELSE o.employee_count END AS employee_count,
       CASE WHEN n.k IS NOT NULL THEN n.lifecycle_stage ELSE o.lifecycle_stage END AS lifecycle_stage,
       CASE WHEN n.k IS NOT NULL THEN n.plan_name ELSE o.plan_name END AS plan_name,
       CASE WHEN n.k IS NOT NULL THEN n.billing_cycle ELSE o.billing_cycle END AS billing_cycle,
       CASE WHEN n.k IS NOT NULL THEN n.mrr ELSE o.mrr END AS mrr,
       CASE WHEN o.k IS NOT NULL THEN o.created_at ELSE n.created_at END AS created_at,
       CASE WHEN n.k IS NOT NULL THEN n.updated_at ELSE o.updated_at END AS updated_at
FROM o FULL OUTER JOIN n ON o.k = n.k
