-- Spend and linearly attributed ad revenue per channel and month, with revenue per unit spent.
-- Every (conversion, touch) pair of one person inside the 30-day lookback is listed here;
-- a conversion's credit to a channel is that channel's share of its touches.
WITH conv AS (
    SELECT DISTINCT event_id,
           lower(regexp_replace(user_data.email, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS person,
           epoch_ms(event_time * 1000) AS time,
           CAST(custom_data.value AS DOUBLE) AS value
    FROM ad_conversions
    WHERE event_name IN ('Subscribe', 'Purchase') AND custom_data.value IS NOT NULL AND custom_data.value <> 0
), tch AS (
    SELECT lower(regexp_replace(email, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS person, channel, touched_at
    FROM marketing_touches
), pairs AS (
    SELECT c.event_id, t.channel
    FROM conv c JOIN tch t
      ON t.person = c.person AND t.touched_at <= c.time AND t.touched_at >= c.time - INTERVAL 30 DAY
), per AS (
    SELECT event_id, channel, count(*) AS n, sum(count(*)) OVER (PARTITION BY event_id) AS total
    FROM pairs GROUP BY event_id, channel
), credit AS (
    SELECT event_id, channel, CAST(n AS DOUBLE) / total AS share FROM per
    UNION ALL
    SELECT event_id, 'unattributed', 1.0 FROM conv WHERE event_id NOT IN (SELECT event_id FROM pairs)
), revenue AS (
    SELECT cr.channel, CAST(date_trunc('month', c.time) AS DATE) AS month,
           sum(cr.share) AS credited_conversions, sum(cr.share * c.value) AS attributed_revenue
    FROM credit cr JOIN conv c USING (event_id)
    GROUP BY cr.channel, CAST(date_trunc('month', c.time) AS DATE)
), spend AS (
    SELECT channel, CAST(date_trunc('month', touched_at) AS DATE) AS month, count(*) AS touches, sum(cost) AS spend
    FROM marketing_touches
    GROUP BY channel, CAST(date_trunc('month', touched_at) AS DATE)
)
SELECT coalesce(s.month, r.month) AS month,
       coalesce(s.channel, r.channel) AS channel,
       coalesce(s.touches, 0) AS touches,
       coalesce(s.spend, 0) AS spend,
       coalesce(r.credited_conversions, 0) AS credited_conversions,
       coalesce(r.attributed_revenue, 0) AS attributed_revenue,
       CASE WHEN coalesce(s.spend, 0) > 0 THEN coalesce(r.attributed_revenue, 0) / CAST(s.spend AS DOUBLE) END AS return_on_spend
FROM spend s FULL JOIN revenue r
  ON s.channel IS NOT DISTINCT FROM r.channel AND s.month IS NOT DISTINCT FROM r.month
