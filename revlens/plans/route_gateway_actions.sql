-- Per-layer actions of each accepted gateway request.
WITH r AS (
    SELECT DISTINCT ON (request_id) request_id, ts, route,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body ELSE '{}' END AS b
    FROM gateway_requests ORDER BY request_id, received_at
), f AS (
    SELECT request_id, route, lower(regexp_replace((CASE WHEN json_type(b, '$."email"') IS NOT NULL AND json_type(b, '$."email"') <> 'NULL' THEN json_extract_string(b, '$."email"') END), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS em, coalesce(regexp_replace((CASE WHEN json_type(b, '$."company"') IS NOT NULL AND json_type(b, '$."company"') <> 'NULL' THEN json_extract_string(b, '$."company"') END), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS company,
           coalesce((CASE WHEN json_type(b, '$."plan_clicked"') IS NOT NULL AND json_type(b, '$."plan_clicked"') <> 'NULL' THEN json_extract_string(b, '$."plan_clicked"') END), 'starter') AS plan_clicked, coalesce((CASE WHEN json_type(b, '$."event"') IS NOT NULL AND json_type(b, '$."event"') <> 'NULL' THEN json_extract_string(b, '$."event"') END), 'Unknown Event') AS event
    FROM r
), acc AS (
    SELECT request_id, route, CASE WHEN route = 'track' AND coalesce(em, '') = '' THEN 'anonymous' ELSE em END AS email,
           company, plan_clicked, event,
           em IN (SELECT lower(regexp_replace(email, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) FROM contacts WHERE email IS NOT NULL) AS known
    FROM f WHERE route = 'track' OR coalesce(em, '') <> ''
), actions(route, layer, action, needs_known, needs_company, value) AS (
    VALUES ('signup', 'crm', 'upsert_contact', false, false, NULL),
           ('signup', 'crm', 'upsert_company', false, true, NULL),
           ('signup', 'crm', 'associate_contact_company', false, true, NULL),
           ('signup', 'billing', 'get_or_create_customer', false, false, NULL),
           ('signup', 'product', '$identify', false, false, NULL),
           ('signup', 'product', 'User Signed Up', false, false, NULL),
           ('signup', 'ads', 'Lead', false, false, NULL),
           ('onboarding-complete', 'crm', 'set_stage_mql', true, false, NULL),
           ('onboarding-complete', 'crm', 'create_deal', false, false, 12000),
           ('onboarding-complete', 'crm', 'associate_deal_contact', true, false, NULL),
           ('onboarding-complete', 'product', 'Onboarding Completed', false, false, NULL),
           ('onboarding-complete', 'product', 'Pricing Page Viewed', false, false, NULL),
           ('onboarding-complete', 'ads', 'CompleteRegistration', false, false, 500),
           ('support-ticket', 'crm', 'add_note', true, false, NULL),
           ('support-ticket', 'support', 'create_ticket', false, false, NULL),
           ('support-ticket', 'product', 'Support Ticket Created', false, false, NULL),
           ('upgrade-intent', 'crm', 'set_stage_sql', true, false, NULL),
           ('upgrade-intent', 'product', 'Upgrade Prompt Clicked', false, false, NULL),
           ('upgrade-intent', 'ads', 'StartTrial', false, false, 1000)
)
SELECT a.request_id, x.layer, x.action, a.email, CAST(x.value AS DECIMAL(18, 2)) AS value
FROM acc a JOIN actions x ON x.route = a.route
WHERE (NOT x.needs_known OR coalesce(a.known, false)) AND (NOT x.needs_company OR a.company <> '')
UNION ALL
SELECT request_id, 'billing', 'create_checkout', email, CAST(CASE plan_clicked WHEN 'starter' THEN 1000 ELSE 5000 END AS DECIMAL(18, 2))
FROM acc WHERE route = 'upgrade-intent' AND plan_clicked IN ('starter', 'pro')
UNION ALL
SELECT request_id, 'product', event, email, CAST(NULL AS DECIMAL(18, 2)) FROM acc WHERE route = 'track'
