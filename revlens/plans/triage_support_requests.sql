-- Support-ticket requests as tickets with plan-based priority, churn-signal flag, codes, tags and defaults.
WITH r AS (
    SELECT DISTINCT ON (request_id) request_id, ts, route,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body ELSE '{}' END AS b
    FROM gateway_requests ORDER BY request_id, received_at
), f AS (
    SELECT request_id, lower(regexp_replace((CASE WHEN json_type(b, '$."email"') IS NOT NULL AND json_type(b, '$."email"') <> 'NULL' THEN json_extract_string(b, '$."email"') END), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS em, coalesce((CASE WHEN json_type(b, '$."plan"') IS NOT NULL AND json_type(b, '$."plan"') <> 'NULL' THEN json_extract_string(b, '$."plan"') END), 'starter') AS plan,
           coalesce((CASE WHEN json_type(b, '$."category"') IS NOT NULL AND json_type(b, '$."category"') <> 'NULL' THEN json_extract_string(b, '$."category"') END), 'technical') AS category,
           coalesce(regexp_replace((CASE WHEN json_type(b, '$."subject"') IS NOT NULL AND json_type(b, '$."subject"') <> 'NULL' THEN json_extract_string(b, '$."subject"') END), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'Support request') AS subject, regexp_replace((CASE WHEN json_type(b, '$."description"') IS NOT NULL AND json_type(b, '$."description"') <> 'NULL' THEN json_extract_string(b, '$."description"') END), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS descr
    FROM r WHERE route = 'support-ticket'
), p AS (
    SELECT *, CASE plan WHEN 'free' THEN 1 WHEN 'starter' THEN 2 WHEN 'pro' THEN 3 WHEN 'enterprise' THEN 4 ELSE 2 END AS priority FROM f
)
SELECT request_id, em AS email, subject, coalesce(descr, subject) AS description, CAST(priority AS INTEGER) AS priority,
       priority >= 3 AS is_churn_signal, CAST(2 AS INTEGER) AS status, CAST(2 AS INTEGER) AS source,
       [category, plan, 'from_dashboard'] AS tags
FROM p WHERE coalesce(em, '') <> ''
