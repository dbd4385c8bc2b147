-- Speaker turns of each call transcript, with the rep's turns marked and words counted.
WITH lines AS (
    SELECT call_id, rep_name, unnest(string_split(transcript, chr(10))) AS line, generate_subscripts(string_split(transcript, chr(10)), 1) AS pos
    FROM sales_calls WHERE transcript IS NOT NULL
), kept AS (
    SELECT *, row_number() OVER (PARTITION BY call_id ORDER BY pos) AS turn,
           CASE WHEN contains(line, ': ') THEN split_part(line, ': ', 1) END AS head,
           CASE WHEN contains(line, ': ') THEN substr(line, strpos(line, ': ') + 2) ELSE line END AS rest
    FROM lines WHERE regexp_replace(line, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> ''
), parsed AS (
    SELECT call_id, turn, rep_name, regexp_replace(rest, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS txt,
           CASE WHEN regexp_matches(head, '^([^(]*)\((.*)\)\s*$') THEN regexp_replace(regexp_extract(head, '^([^(]*)\((.*)\)\s*$', 1), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') ELSE regexp_replace(head, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS speaker,
           CASE WHEN regexp_matches(head, '^([^(]*)\((.*)\)\s*$') THEN regexp_replace(regexp_extract(head, '^([^(]*)\((.*)\)\s*$', 2), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS company
    FROM kept
)
SELECT call_id, CAST(turn AS INTEGER) AS turn, speaker, company, coalesce(speaker = regexp_replace(rep_name, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), false) AS is_rep,
       txt AS turn_text,
       CAST(CASE WHEN txt = '' THEN 0 ELSE len(regexp_split_to_array(txt, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) END AS INTEGER) AS words
FROM parsed
