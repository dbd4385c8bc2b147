-- Each person's latest value of every profile property from identify events.
WITH e AS (
    SELECT DISTINCT ON (event_id) event_id, lower(regexp_replace(distinct_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS p, ts, properties
    FROM product_events
    WHERE event = '$identify' AND json_valid(properties) AND json_type(properties) = 'OBJECT'
), s AS (
    SELECT event_id, p, ts, json_type(properties, '$."$set"') = 'OBJECT' AS is_set,
           CASE WHEN json_type(properties, '$."$set"') = 'OBJECT' THEN json_extract(properties, '$."$set"') ELSE json(properties) END AS obj
    FROM e
), kv AS (
    SELECT event_id, p, ts, k, json_extract(obj, '$."' || k || '"') AS v
    FROM (SELECT *, unnest(json_keys(obj)) AS k FROM s)
    WHERE is_set OR NOT starts_with(k, '$')
), vals AS (
    SELECT event_id, p, ts, k, CASE WHEN json_type(v) = 'VARCHAR' THEN json_extract_string(v, '$') ELSE CAST(v AS VARCHAR) END AS val
    FROM kv WHERE json_type(v) <> 'NULL'
), latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY p, k ORDER BY ts DESC, event_id DESC) AS rn FROM vals) WHERE rn = 1
)
SELECT p AS distinct_id, map_from_entries(list(struct_pack(k := k, v := val))) AS profile
FROM latest GROUP BY p
