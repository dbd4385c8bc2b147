-- Sessions per person that break on a gap of more than 30 minutes.
WITH e AS (
    SELECT * FROM (SELECT DISTINCT ON (event_id) event_id, lower(regexp_replace(distinct_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS p, ts FROM product_events) WHERE p <> 'anonymous'
), g AS (
    SELECT p, ts, event_id,
           CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
    FROM e WINDOW w AS (PARTITION BY p ORDER BY ts, event_id)
), h AS (
    SELECT p, ts, sum(s) OVER (PARTITION BY p ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT p AS distinct_id, min(ts) AS session_start, max(ts) AS last_event_at, count(*) AS event_count,
       CAST(floor((epoch_us(max(ts)) - epoch_us(min(ts))) / 1000000) AS BIGINT) AS duration_seconds
FROM h GROUP BY p, sid
