-- Conversions matched to contacts by normalised e-mail, per event name.
WITH c AS (SELECT DISTINCT event_id, event_name, lower(regexp_replace(user_data.email, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS em FROM ad_conversions),
k AS (SELECT DISTINCT lower(regexp_replace(email, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS em FROM contacts WHERE email IS NOT NULL AND email <> ''),
m AS (SELECT c.event_id, c.event_name, c.em IN (SELECT em FROM k) AND c.em IS NOT NULL AS matched FROM c)
SELECT event_name, count(*) AS conversions, count(*) FILTER (WHERE matched) AS matched,
       count(*) FILTER (WHERE NOT matched) AS unmatched, count(*) FILTER (WHERE matched) / count(*) AS match_rate
FROM m GROUP BY event_name
