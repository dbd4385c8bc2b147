-- Events and active people per UTC day and event name.
WITH e AS (SELECT DISTINCT ON (event_id) event_id, lower(regexp_replace(distinct_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS p, event, ts FROM product_events)
SELECT CAST(ts AS DATE) AS activity_date, event, count(DISTINCT event_id) AS event_count,
       count(DISTINCT CASE WHEN p <> 'anonymous' THEN p END) AS people
FROM e GROUP BY 1, 2
