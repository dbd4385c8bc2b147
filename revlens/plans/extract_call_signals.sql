-- Known objection and buying-signal phrases contained in each transcript, ignoring case.
WITH phrases AS (
    SELECT DISTINCT 'objection' AS kind, regexp_replace(objection_raised, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS phrase FROM sales_calls WHERE objection_raised IS NOT NULL
    UNION
    SELECT DISTINCT 'buying_signal', regexp_replace(buying_signal, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') FROM sales_calls WHERE buying_signal IS NOT NULL
)
SELECT DISTINCT c.call_id, p.kind, p.phrase
FROM sales_calls c JOIN phrases p ON contains(lower(c.transcript), lower(p.phrase))
WHERE c.transcript IS NOT NULL AND p.phrase <> ''
