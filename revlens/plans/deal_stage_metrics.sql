-- Deals and value per stage and overall, with average size and days to close.
WITH d AS (
    SELECT deal_stage,
           CASE WHEN regexp_matches(regexp_replace(amount, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(regexp_replace(amount, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DECIMAL(18, 2)) END AS value,
           CASE WHEN deal_stage IN ('closedwon', 'closedlost') THEN close_date - CAST(created_at AS DATE) END AS days
    FROM crm_deals
)
SELECT deal_stage, count(*) AS deals, CAST(coalesce(sum(value), 0) AS DECIMAL(18, 2)) AS total_value,
       avg(CAST(value AS DOUBLE)) AS avg_value, avg(CAST(days AS DOUBLE)) AS avg_days_to_close
FROM d GROUP BY deal_stage
UNION ALL
SELECT NULL, count(*), CAST(coalesce(sum(value), 0) AS DECIMAL(18, 2)), avg(CAST(value AS DOUBLE)), avg(CAST(days AS DOUBLE)) FROM d
