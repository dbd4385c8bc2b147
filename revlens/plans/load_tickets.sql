-- Tickets with a usable requester e-mail, its domain, labelled codes and the unresolved flag.
WITH t AS (SELECT *, lower(regexp_replace(email, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS em FROM tickets)
SELECT ticket_id, em AS email, regexp_extract(em, '@([^@]*)$', 1) AS email_domain, priority,
       CASE priority WHEN 1 THEN 'low' WHEN 3 THEN 'high' WHEN 4 THEN 'urgent' END AS priority_label,
       status, CASE status WHEN 2 THEN 'open' WHEN 5 THEN 'closed' END AS status_label,
       status IN (2, 3) AS unresolved, coalesce(tags, CAST([] AS VARCHAR[])) AS tags, created_at, updated_at
FROM t WHERE em IS NOT NULL AND em <> '' AND em LIKE '%@%'
