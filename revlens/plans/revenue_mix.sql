-- Collected revenue per month: recurring by plan, one-time by service, subtotals per type and a monthly total.
WITH paid AS (SELECT DISTINCT ON (charge_id) * FROM billing_charges WHERE status = 'paid'),
typed AS (
    SELECT CAST(date_trunc('month', p.charge_date) AS DATE) AS month,
           CASE WHEN p.kind = 'subscription' THEN 'recurring' ELSE 'one_time' END AS revenue_type,
           CASE WHEN p.kind = 'subscription' THEN s.plan_name ELSE p.description END AS item, p.amount
    FROM paid p LEFT JOIN subscriptions s ON s.subscription_id = p.subscription_id
    WHERE p.kind IN ('subscription', 'one_time')
)
SELECT month, CASE grouping(month, revenue_type, item) WHEN 0 THEN 'item' WHEN 1 THEN 'type' ELSE 'total' END AS level,
       revenue_type, item, CAST(sum(amount) AS DECIMAL(18, 2)) AS amount, count(*) AS charges
FROM typed GROUP BY GROUPING SETS ((month, revenue_type, item), (month, revenue_type), (month))
