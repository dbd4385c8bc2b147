-- Contacts, deals and tickets that the request log creates or moves, requests applied in order of time.
WITH copies AS (
    SELECT DISTINCT ON (request_id) request_id, ts, route, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body ELSE '{}' END AS b
    FROM gateway_requests ORDER BY request_id, received_at
),
r AS (
    SELECT request_id, ts, route,
           lower(regexp_replace(CASE WHEN json_type(b, '$.email') <> 'NULL' THEN b ->> '$.email' END, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS email,
           coalesce(regexp_replace(CASE WHEN json_type(b, '$.company') <> 'NULL' THEN b ->> '$.company' END, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS company,
           regexp_replace(coalesce(CASE WHEN json_type(b, '$.subject') <> 'NULL' THEN b ->> '$.subject' END, 'Support request'), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS subject
    FROM copies WHERE route IN ('signup', 'onboarding-complete', 'support-ticket', 'upgrade-intent')
),
held AS (SELECT DISTINCT lower(regexp_replace(email, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS email FROM contacts),
marked AS (
    SELECT r.*, email IN (SELECT email FROM held WHERE email IS NOT NULL)
                OR coalesce(bool_or(route = 'signup') OVER (PARTITION BY email ORDER BY ts, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS known
    FROM r WHERE email <> ''
),
stages AS (
    SELECT *, CASE route WHEN 'signup' THEN 'lead' WHEN 'onboarding-complete' THEN 'marketingqualifiedlead' ELSE 'salesqualifiedlead' END AS stage
    FROM marked WHERE route <> 'support-ticket' AND known = (route <> 'signup')
)
SELECT 'deals' AS target, request_id, email, known, company || ' — Free Audit' AS name, 'appointmentscheduled' AS stage, CAST(12000 AS DECIMAL(18, 2)) AS amount
FROM marked WHERE route = 'onboarding-complete'
UNION ALL
SELECT 'tickets', request_id, email, known, subject, NULL, NULL FROM marked WHERE route = 'support-ticket'
UNION ALL
SELECT 'contacts', request_id, email, known, NULL, stage, NULL FROM stages
QUALIFY row_number() OVER (PARTITION BY email ORDER BY ts DESC, request_id DESC) = 1
