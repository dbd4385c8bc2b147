-- Accounts and MRR still paying per first paying month and months since then.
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
), paying AS (SELECT account_id, month, c FROM closing WHERE c > 0),
cohort AS (SELECT account_id, min(month) AS cohort_month FROM paying GROUP BY account_id),
cgrid AS (
    SELECT DISTINCT c.cohort_month, m.month FROM cohort c JOIN months m ON m.month >= c.cohort_month
)
SELECT g.cohort_month,
       CAST(datediff('month', g.cohort_month, g.month) AS INTEGER) AS months_since,
       count(p.account_id) AS accounts,
       CAST(coalesce(sum(p.c), 0) AS DECIMAL(18, 2)) AS mrr
FROM cgrid g
LEFT JOIN cohort c ON c.cohort_month = g.cohort_month
LEFT JOIN paying p ON p.account_id = c.account_id AND p.month = g.month
GROUP BY g.cohort_month, g.month
