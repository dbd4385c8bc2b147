-- Sessions per person, opened by 'Session Started' or a gap of over 30 minutes.
WITH e AS (
    SELECT DISTINCT event_id, lower(regexp_replace(distinct_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS p, event, ts FROM product_events WHERE lower(regexp_replace(distinct_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) <> 'anonymous'
), f AS (
    SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR event = 'Session Started' OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS st
    FROM e WINDOW w AS (PARTITION BY p ORDER BY ts, event_id)
), g AS (
    SELECT *, sum(st) OVER (PARTITION BY p ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS sid FROM f
)
SELECT p AS distinct_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       CAST(floor((epoch_us(max(ts)) - epoch_us(min(ts))) / 1000000) AS BIGINT) AS duration_seconds
FROM g GROUP BY p, sid
