-- Expected invoices: one per 30-day (365-day annual) period after any trial.
WITH s AS (
    SELECT subscription_id, mrr, billing_cycle,
           started_at + to_days(coalesce(trial_days, 0)) AS bs,
           CASE WHEN billing_cycle = 'annual' THEN 365 ELSE 30 END AS len,
           CASE WHEN canceled_at IS NOT NULL AND canceled_at < TIMESTAMP '2024-07-01' THEN canceled_at ELSE TIMESTAMP '2024-07-01' END AS bound
    FROM subscriptions
), p AS (
    SELECT s.*, n FROM s, range(0, 1000) r(n)
    WHERE bs + to_days(CAST(n * len AS INTEGER)) < bound
)
SELECT subscription_id, CAST(n AS INTEGER) AS period_index,
       CAST(bs + to_days(CAST(n * len AS INTEGER)) AS DATE) AS period_start,
       CAST(bs + to_days(CAST((n + 1) * len AS INTEGER)) AS DATE) AS period_end,
       CAST(CASE WHEN mrr IS NOT NULL THEN greatest(CASE WHEN billing_cycle = 'annual' THEN mrr * 12 ELSE mrr END, 0) END AS DECIMAL(18, 2)) AS amount
FROM p
