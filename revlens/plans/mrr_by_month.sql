-- MRR, ARR, paying accounts and growth at each completed month end.
WITH months AS (
    SELECT CAST(m AS DATE) AS month FROM (
        SELECT unnest(generate_series(CAST(date_trunc('month', min(started_at)) AS TIMESTAMP), TIMESTAMP '2024-06-01', INTERVAL 1 MONTH)) AS m
        FROM subscriptions)
), live AS (
    SELECT m.month, s.account_id, s.mrr
    FROM months m JOIN subscriptions s
      ON s.started_at + to_days(coalesce(s.trial_days, 0)) < m.month + INTERVAL 1 MONTH
     AND (s.canceled_at IS NULL OR s.canceled_at >= m.month + INTERVAL 1 MONTH)
     AND s.mrr IS NOT NULL
), agg AS (
    SELECT m.month, CAST(coalesce(sum(l.mrr), 0) AS DECIMAL(18, 2)) AS mrr,
           count(DISTINCT CASE WHEN l.mrr > 0 THEN l.account_id END) AS paying_accounts
    FROM months m LEFT JOIN live l ON l.month = m.month GROUP BY m.month
)
SELECT month, mrr, CAST(mrr * 12 AS DECIMAL(18, 2)) AS arr, paying_accounts,
       CASE WHEN lag(mrr) OVER (ORDER BY month) = 0 THEN NULL
            ELSE CAST((mrr - lag(mrr) OVER (ORDER BY month)) AS DOUBLE) / CAST(lag(mrr) OVER (ORDER BY month) AS DOUBLE) END AS growth
FROM agg
