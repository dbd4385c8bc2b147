-- Every expected invoice with the charges made in its period, and charges outside any period.
WITH s AS (
    SELECT subscription_id, mrr, billing_cycle,
           started_at + to_days(coalesce(trial_days, 0)) AS bs,
           CASE WHEN billing_cycle = 'annual' THEN 365 ELSE 30 END AS len,
           CASE WHEN canceled_at IS NOT NULL AND canceled_at < TIMESTAMP '2024-07-01' THEN canceled_at ELSE TIMESTAMP '2024-07-01' END AS bound
    FROM subscriptions
), p AS (
    SELECT s.*, n FROM s, range(0, 1000) r(n)
    WHERE bs + to_days(CAST(n * len AS INTEGER)) < bound
), expected AS (
    SELECT subscription_id, CAST(n AS INTEGER) AS period_index,
       CAST(bs + to_days(CAST(n * len AS INTEGER)) AS DATE) AS period_start,
       CAST(bs + to_days(CAST((n + 1) * len AS INTEGER)) AS DATE) AS period_end,
       CAST(CASE WHEN mrr IS NOT NULL THEN greatest(CASE WHEN billing_cycle = 'annual' THEN mrr * 12 ELSE mrr END, 0) END AS DECIMAL(18, 2)) AS amount
FROM p
), c AS (SELECT DISTINCT ON (charge_id) *, CASE WHEN status = 'paid' THEN amount ELSE 0 END AS paid FROM billing_charges WHERE kind = 'subscription'),
matched AS (
    SELECT c.subscription_id, e.period_index, c.paid
    FROM c LEFT JOIN expected e ON e.subscription_id = c.subscription_id AND c.charge_date >= e.period_start AND c.charge_date < e.period_end
), billed AS (SELECT subscription_id, period_index, count(*) AS attempts, sum(paid) AS collected FROM matched GROUP BY ALL)
SELECT e.subscription_id, e.period_index, e.amount AS expected, coalesce(b.attempts, 0) AS attempts, CAST(coalesce(b.collected, 0) AS DECIMAL(18, 2)) AS collected,
       CASE WHEN e.amount IS NULL THEN 'unpriced' WHEN coalesce(b.collected, 0) = e.amount THEN 'ok' WHEN b.attempts IS NULL THEN 'missing'
            WHEN b.collected < e.amount THEN 'short' ELSE 'over' END AS finding
FROM expected e LEFT JOIN billed b USING (subscription_id, period_index)
UNION ALL
SELECT subscription_id, NULL, NULL, attempts, CAST(collected AS DECIMAL(18, 2)), 'unexpected' FROM billed WHERE period_index IS NULL
