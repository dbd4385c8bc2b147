-- The event table: one row per distinct event id, as first received.
SELECT DISTINCT ON (event_id) event_id, distinct_id, event, ts, received_at, properties, source
FROM product_events ORDER BY event_id, received_at
