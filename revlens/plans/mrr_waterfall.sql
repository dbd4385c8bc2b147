-- Monthly MRR bridge, classified per account and summed.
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
)
SELECT month,
       CAST(sum(o) AS DECIMAL(18, 2)) AS opening,
       CAST(sum(CASE WHEN o = 0 AND c > 0 AND NOT paid_before THEN c ELSE 0 END) AS DECIMAL(18, 2)) AS new_mrr,
       CAST(sum(CASE WHEN o = 0 AND c > 0 AND paid_before THEN c ELSE 0 END) AS DECIMAL(18, 2)) AS reactivation,
       CAST(sum(CASE WHEN o > 0 AND c > o THEN c - o ELSE 0 END) AS DECIMAL(18, 2)) AS expansion,
       CAST(sum(CASE WHEN o > 0 AND c > 0 AND c < o THEN o - c ELSE 0 END) AS DECIMAL(18, 2)) AS contraction,
       CAST(sum(CASE WHEN o > 0 AND c = 0 THEN o ELSE 0 END) AS DECIMAL(18, 2)) AS churn,
       CAST(sum(c) AS DECIMAL(18, 2)) AS closing
FROM w GROUP BY month
