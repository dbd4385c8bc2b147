-- Collected, recognised and deferred revenue per month; every charge is earned day by day, in whole cents rounded down.
WITH c AS (
    SELECT DISTINCT ON (charge_id) charge_date, CAST(amount * 100 AS BIGINT) AS cents,
           CASE WHEN kind = 'subscription' THEN CASE WHEN s.billing_cycle = 'annual' THEN 365 ELSE 30 END ELSE 1 END AS days
    FROM billing_charges LEFT JOIN subscriptions s USING (subscription_id)
    WHERE billing_charges.status = 'paid' AND charge_date < DATE '2024-07-01'
), months AS (
    SELECT CAST(m AS DATE) AS month, CAST(m + INTERVAL 1 MONTH AS DATE) AS next
    FROM (SELECT unnest(generate_series(date_trunc('month', min(charge_date)), TIMESTAMP '2024-06-01', INTERVAL 1 MONTH)) AS m FROM c)
), totals AS (
    SELECT month, sum(cents) FILTER (charge_date >= month) AS charged, sum(cents) AS all_charged,
           sum(CAST(floor(cents * least(next - charge_date, days) / days) AS BIGINT)) AS earned
    FROM months JOIN c ON charge_date < next GROUP BY month
)
SELECT month, CAST(coalesce(charged, 0) / 100 AS DECIMAL(18, 2)) AS collected,
       CAST((earned - lag(earned, 1, 0) OVER (ORDER BY month)) / 100 AS DECIMAL(18, 2)) AS recognised,
       CAST((all_charged - earned) / 100 AS DECIMAL(18, 2)) AS deferred
FROM totals
