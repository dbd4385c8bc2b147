-- Contact table after loading rows before 2024 and upserting later rows by normalised e-mail.

WITH v AS (SELECT * FROM (SELECT *, lower(regexp_replace(email, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS k FROM contacts) WHERE k IS NOT NULL AND k <> '' AND k LIKE '%@%'),
o AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY updated_at DESC, contact_id DESC) AS rn
                   FROM v WHERE updated_at < TIMESTAMP '2024-01-01') WHERE rn = 1
), n AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY updated_at DESC, contact_id DESC) AS rn
                   FROM v WHERE updated_at >= TIMESTAMP '2024-01-01') WHERE rn = 1
)
SELECT coalesce(n.k, o.k) AS email,
       CASE WHEN o.k IS NOT NULL THEN o.contact_id ELSE n.contact_id END AS contact_id,
       CASE WHEN n.k IS NOT NULL THEN n.account_id ELSE o.account_id END AS account_id,
       CASE WHEN n.k IS NOT NULL THEN n.first_name ELSE o.first_name END AS first_name,
       CASE WHEN n.k IS NOT NULL THEN n.last_name ELSE o.last_name END AS last_name,
       CASE WHEN n.k IS NOT NULL THEN n.job_title ELSE o.job_title END AS job_title,
       CASE WHEN n.k IS NOT NULL THEN n.lead_score ELSE o.lead_score END AS lead_score,
       CASE WHEN n.k IS NOT NULL THEN n.raw_source ELSE o.raw_source END AS raw_source,
       CASE WHEN n.k IS NOT NULL THEN n.lifecycle_stage ELSE o.lifecycle_stage END AS lifecycle_stage,
       CASE WHEN o.k IS NOT NULL THEN o.created_at ELSE n.created_at END AS created_at,
       CASE WHEN n.k IS NOT NULL THEN n.updated_at ELSE o.updated_at END AS updated_at
FROM o FULL OUTER JOIN n ON o.k = n.k
