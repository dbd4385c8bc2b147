-- Net promoter score per plan segment from each person's latest valid survey answer.
WITH spk AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY dkey ORDER BY updated_at DESC, account_id DESC) AS rn
        FROM (SELECT *, lower(regexp_replace(domain, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS dkey FROM accounts) WHERE dkey IS NOT NULL AND dkey <> ''
    ) WHERE rn = 1
), answers AS (
    SELECT lower(regexp_replace(distinct_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS person, ts, event_id, CAST(json_extract(properties, '$.score') AS BIGINT) AS score
    FROM product_events
    WHERE event = 'Survey Answered' AND json_valid(properties)
      AND json_type(properties, '$.score') IN ('UBIGINT', 'BIGINT')
), valid AS (SELECT * FROM answers WHERE score BETWEEN 0 AND 10),
latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY person ORDER BY ts DESC, event_id DESC) AS rn FROM valid) WHERE rn = 1
), seg AS (
    SELECT l.score, coalesce(lower(s.plan_name), 'unknown') AS segment
    FROM latest l LEFT JOIN spk s ON s.dkey = CASE WHEN l.person LIKE '%@%' THEN regexp_extract(l.person, '@([^@]*)$', 1) WHEN starts_with(l.person, 'user_') THEN replace(substr(l.person, 6), '_', '.') END
)
SELECT segment, count(*) AS responses, count(*) FILTER (WHERE score >= 9) AS promoters,
       count(*) FILTER (WHERE score <= 6) AS detractors,
       100.0 * (count(*) FILTER (WHERE score >= 9) - count(*) FILTER (WHERE score <= 6)) / count(*) AS nps
FROM seg GROUP BY segment
