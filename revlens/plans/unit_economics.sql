-- Monthly CAC, ARPU, churn rate, LTV, LTV:CAC and payback months (gross margin 0.8).
WITH months AS (
    SELECT CAST(m AS DATE) AS month FROM (
        SELECT unnest(generate_series(CAST(date_trunc('month', min(started_at)) AS TIMESTAMP), TIMESTAMP '2024-06-01', INTERVAL 1 MONTH)) AS m
        FROM subscriptions)
), accts AS (SELECT DISTINCT account_id FROM subscriptions WHERE mrr IS NOT NULL),
grid AS (SELECT a.account_id, m.month FROM accts a, months m),
closing AS (
    SELECT g.account_id, g.month, coalesce(sum(s.mrr), 0) AS c
    FROM grid g LEFT JOIN subscriptions s
      ON s.account_id = g.account_id AND s.mrr IS NOT NULL
     AND s.started_at + to_days(coalesce(s.trial_days, 0)) < g.month + INTERVAL 1 MONTH
     AND (s.canceled_at IS NULL OR s.canceled_at >= g.month + INTERVAL 1 MONTH)
    GROUP BY g.account_id, g.month
), w AS (
    SELECT account_id, month, c,
           coalesce(lag(c) OVER (PARTITION BY account_id ORDER BY month), 0) AS o,
           coalesce(max(c) OVER (PARTITION BY account_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) > 0 AS paid_before
    FROM closing
), cls AS (
    SELECT account_id, month, o, c,
           CASE WHEN o = 0 AND c > 0 AND NOT paid_before THEN c ELSE 0 END AS new_mrr,
           CASE WHEN o > 0 AND c > o THEN c - o ELSE 0 END AS expansion,
           CASE WHEN o > 0 AND c > 0 AND c < o THEN o - c ELSE 0 END AS contraction,
           CASE WHEN o > 0 AND c = 0 THEN o ELSE 0 END AS churn
    FROM w
), b AS (
    SELECT month, sum(o) AS opening, sum(c) AS closing, sum(expansion) AS expansion,
           sum(contraction) AS contraction, sum(churn) AS churn,
           count(*) FILTER (WHERE new_mrr > 0) AS new_customers,
           count(*) FILTER (WHERE c > 0) AS customers
    FROM cls GROUP BY month
), spend AS (
    SELECT CAST(date_trunc('month', touched_at) AS DATE) AS month, sum(cost) AS spend
    FROM marketing_touches WHERE cost IS NOT NULL GROUP BY 1
), r AS (
    SELECT b.month, coalesce(s.spend, 0) AS spend, b.new_customers,
           CASE WHEN b.new_customers <> 0 THEN CAST(coalesce(s.spend, 0) AS DOUBLE) / b.new_customers END AS cac,
           CASE WHEN b.customers <> 0 THEN CAST(b.closing AS DOUBLE) / b.customers END AS arpu,
           CASE WHEN b.opening <> 0 THEN CAST(b.churn AS DOUBLE) / CAST(b.opening AS DOUBLE) END AS churn_rate
    FROM b LEFT JOIN spend s USING (month)
)
SELECT month, CAST(spend AS DECIMAL(18, 2)) AS spend, new_customers, cac, arpu, churn_rate,
       CASE WHEN churn_rate <> 0 THEN arpu / churn_rate END AS ltv,
       CASE WHEN cac <> 0 THEN (CASE WHEN churn_rate <> 0 THEN arpu / churn_rate END) / cac END AS ltv_to_cac,
       CASE WHEN arpu * 0.8 <> 0 THEN cac / (arpu * 0.8) END AS payback_months
FROM r
