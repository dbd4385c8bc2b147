-- One row per customer domain: live MRR, engagement segment, churn score, open tickets, recent errors.

WITH spk AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY dkey ORDER BY updated_at DESC, account_id DESC) AS rn
        FROM (SELECT *, lower(regexp_replace(domain, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS dkey FROM accounts) WHERE dkey IS NOT NULL AND dkey <> ''
    ) WHERE rn = 1
), cust AS (
    SELECT dkey AS domain, company_name, lifecycle_stage FROM spk WHERE lifecycle_stage IN ('active', 'at_risk', 'won')
), m AS (
    SELECT a.dkey AS domain, sum(s.mrr) AS mrr
    FROM subscriptions s JOIN (SELECT DISTINCT account_id, lower(regexp_replace(domain, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS dkey FROM accounts) a ON a.account_id = s.account_id
    WHERE s.started_at + to_days(coalesce(s.trial_days, 0)) < TIMESTAMP '2024-07-01'
      AND (s.canceled_at IS NULL OR s.canceled_at >= TIMESTAMP '2024-07-01')
    GROUP BY 1
), seg AS (
WITH e AS (
    SELECT (CASE WHEN lower(regexp_replace(distinct_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) LIKE '%@%' THEN regexp_extract(lower(regexp_replace(distinct_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '@([^@]*)$', 1) WHEN starts_with(lower(regexp_replace(distinct_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), 'user_') THEN replace(substr(lower(regexp_replace(distinct_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), 6), '_', '.') END) AS domain, ts, event, properties FROM product_events WHERE ts < TIMESTAMP '2024-07-01'
), per AS (
    SELECT domain, min(ts) AS first_seen, max(ts) AS last_seen,
           bool_or(event = 'Feature Used' AND ts >= TIMESTAMP '2024-06-17'
                   AND coalesce((CASE WHEN (json_valid(properties) AND json_type(properties) = 'OBJECT') AND json_type(properties, '$."feature_action"') = 'VARCHAR' THEN json_extract_string(properties, '$."feature_action"') END) IN ('export_failed_error', 'remediation_failed_error'), false)) AS risk
    FROM e WHERE domain IS NOT NULL GROUP BY domain
)
SELECT domain, first_seen, last_seen,
       CASE WHEN TIMESTAMP '2024-07-01' - last_seen >= INTERVAL 45 DAY THEN 'ghost'
            WHEN TIMESTAMP '2024-07-01' - last_seen >= INTERVAL 10 DAY THEN 'stalled'
            WHEN first_seen >= TIMESTAMP '2024-06-30' THEN 'new'
            WHEN risk THEN 'at_risk' ELSE 'healthy' END AS segment
FROM per
), churn AS (
WITH e AS (
    SELECT DISTINCT event_id, (CASE WHEN lower(regexp_replace(distinct_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) LIKE '%@%' THEN regexp_extract(lower(regexp_replace(distinct_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '@([^@]*)$', 1) WHEN starts_with(lower(regexp_replace(distinct_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), 'user_') THEN replace(substr(lower(regexp_replace(distinct_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), 6), '_', '.') END) AS domain, (CASE WHEN (json_valid(properties) AND json_type(properties) = 'OBJECT') AND json_type(properties, '$."feature_action"') = 'VARCHAR' THEN json_extract_string(properties, '$."feature_action"') END) AS action
    FROM product_events
    WHERE event = 'Feature Used' AND ts >= TIMESTAMP '2024-06-17' AND ts < TIMESTAMP '2024-07-01'
), per AS (
    SELECT domain, count(*) FILTER (WHERE action = 'latency_alert') AS latency_alerts,
           count(*) FILTER (WHERE action = 'export_failed_error') AS export_failures
    FROM e WHERE domain IS NOT NULL GROUP BY domain
)
SELECT domain, latency_alerts, export_failures, (latency_alerts + export_failures) / 14.0 AS score
FROM per WHERE latency_alerts > 0 OR export_failures > 0
), tix AS (
    SELECT regexp_extract(lower(regexp_replace(email, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '@([^@]*)$', 1) AS domain, count(*) AS open_tickets
    FROM tickets WHERE status IN (2, 3) AND lower(regexp_replace(email, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) LIKE '%@%' GROUP BY 1
), errs AS (
    SELECT CASE WHEN d LIKE '%@%' THEN regexp_extract(d, '@([^@]*)$', 1) WHEN starts_with(d, 'user_') THEN replace(substr(d, 6), '_', '.') END AS domain, count(DISTINCT event_id) AS errors
    FROM (SELECT event_id, lower(regexp_replace(distinct_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS d FROM product_events
          WHERE event = 'Feature Used' AND ts >= TIMESTAMP '2024-06-17' AND ts < TIMESTAMP '2024-07-01'
            AND (CASE WHEN (json_valid(properties) AND json_type(properties) = 'OBJECT') AND json_type(properties, '$."feature_action"') = 'VARCHAR' THEN json_extract_string(properties, '$."feature_action"') END) IN ('export_failed_error', 'remediation_failed_error'))
    GROUP BY 1
), overview AS (
    SELECT c.domain, c.company_name, c.lifecycle_stage, CAST(coalesce(m.mrr, 0) AS DECIMAL(18, 2)) AS mrr, s.segment,
           CAST(coalesce(h.score, 0.0) AS DOUBLE) AS churn_score, CAST(coalesce(t.open_tickets, 0) AS BIGINT) AS open_tickets,
           CAST(coalesce(e.errors, 0) AS BIGINT) AS errors_14d
    FROM cust c LEFT JOIN m ON m.domain = c.domain LEFT JOIN seg s ON s.domain = c.domain
    LEFT JOIN churn h ON h.domain = c.domain LEFT JOIN tix t ON t.domain = c.domain LEFT JOIN errs e ON e.domain = c.domain
)
SELECT * FROM overview
