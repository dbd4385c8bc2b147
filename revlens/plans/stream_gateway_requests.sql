-- Accepted gateway requests, once per request id, with route defaults applied.
WITH r AS (
    SELECT DISTINCT ON (request_id) request_id, ts, route,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body ELSE '{}' END AS b
    FROM gateway_requests ORDER BY request_id, received_at
), f AS (
    SELECT request_id, ts, route, lower(regexp_replace((CASE WHEN json_type(b, '$."email"') IS NOT NULL AND json_type(b, '$."email"') <> 'NULL' THEN json_extract_string(b, '$."email"') END), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS em, (CASE WHEN json_type(b, '$."company"') IS NOT NULL AND json_type(b, '$."company"') <> 'NULL' THEN json_extract_string(b, '$."company"') END) AS company, (CASE WHEN json_type(b, '$."source"') IS NOT NULL AND json_type(b, '$."source"') <> 'NULL' THEN json_extract_string(b, '$."source"') END) AS source,
           (CASE WHEN json_type(b, '$."category"') IS NOT NULL AND json_type(b, '$."category"') <> 'NULL' THEN json_extract_string(b, '$."category"') END) AS category, (CASE WHEN json_type(b, '$."subject"') IS NOT NULL AND json_type(b, '$."subject"') <> 'NULL' THEN json_extract_string(b, '$."subject"') END) AS subject, (CASE WHEN json_type(b, '$."plan_clicked"') IS NOT NULL AND json_type(b, '$."plan_clicked"') <> 'NULL' THEN json_extract_string(b, '$."plan_clicked"') END) AS plan_clicked, (CASE WHEN json_type(b, '$."event"') IS NOT NULL AND json_type(b, '$."event"') <> 'NULL' THEN json_extract_string(b, '$."event"') END) AS event
    FROM r
)
SELECT request_id, ts, route,
       CASE WHEN route = 'track' AND coalesce(em, '') = '' THEN 'anonymous' ELSE em END AS email,
       CASE WHEN route <> 'track' THEN coalesce(regexp_replace(company, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') END AS company,
       CASE WHEN route IN ('signup', 'onboarding-complete') THEN coalesce(source, 'organic') END AS source,
       CASE WHEN route = 'support-ticket' THEN coalesce(category, 'technical') END AS category,
       CASE WHEN route = 'support-ticket' THEN coalesce(subject, 'Support request') END AS subject,
       CASE WHEN route = 'upgrade-intent' THEN coalesce(plan_clicked, 'starter') END AS plan_clicked,
       CASE WHEN route = 'track' THEN coalesce(event, 'Unknown Event') END AS event
FROM f
WHERE route = 'track' OR coalesce(em, '') <> ''
