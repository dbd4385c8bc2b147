-- Signup requests as leads: e-mail, first and last name, e-mail domain, company and source.
WITH r AS (
    SELECT DISTINCT ON (request_id) request_id, ts, route,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body ELSE '{}' END AS b
    FROM gateway_requests ORDER BY request_id, received_at
), f AS (
    SELECT request_id, lower(regexp_replace((CASE WHEN json_type(b, '$."email"') IS NOT NULL AND json_type(b, '$."email"') <> 'NULL' THEN json_extract_string(b, '$."email"') END), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS em, regexp_replace((CASE WHEN json_type(b, '$."name"') IS NOT NULL AND json_type(b, '$."name"') <> 'NULL' THEN json_extract_string(b, '$."name"') END), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS nm, (CASE WHEN json_type(b, '$."company"') IS NOT NULL AND json_type(b, '$."company"') <> 'NULL' THEN json_extract_string(b, '$."company"') END) AS co, (CASE WHEN json_type(b, '$."source"') IS NOT NULL AND json_type(b, '$."source"') <> 'NULL' THEN json_extract_string(b, '$."source"') END) AS src
    FROM r WHERE route = 'signup'
), t AS (
    SELECT *, CASE WHEN coalesce(nm, '') = '' THEN CAST([] AS VARCHAR[]) ELSE regexp_split_to_array(nm, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+') END AS tokens FROM f
)
SELECT request_id, em AS email,
       coalesce(tokens[1], '') AS first_name,
       CASE WHEN len(tokens) >= 2 THEN tokens[len(tokens)] ELSE '' END AS last_name,
       CASE WHEN em LIKE '%@%' THEN regexp_extract(em, '@([^@]*)$', 1) ELSE '' END AS domain,
       coalesce(regexp_replace(co, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS company, coalesce(src, 'organic') AS source
FROM t WHERE coalesce(em, '') <> ''
