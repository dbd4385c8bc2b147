-- Billing price of each paying or trial account.
WITH k AS (
    SELECT account_id,
           CASE WHEN lifecycle_stage IN ('active', 'at_risk', 'won') AND billing_cycle = 'annual' THEN lower(plan_name) || '_annual'
                ELSE lower(plan_name) END AS price_key,
           CASE WHEN lifecycle_stage = 'trial' THEN 14 ELSE 0 END AS trial_days
    FROM accounts WHERE lifecycle_stage IN ('active', 'at_risk', 'won', 'trial')
), p AS (
    SELECT * FROM (VALUES ('starter', 100000, 'month'), ('pro', 500000, 'month'),
                          ('starter_annual', 1000000, 'year'), ('pro_annual', 5000000, 'year')) t(price_key, cents, iv)
)
SELECT k.account_id, k.price_key, CAST(p.cents AS BIGINT) AS unit_amount_cents, p.iv AS billing_interval,
       CAST(CASE WHEN p.iv = 'month' THEN p.cents / 100.0 WHEN p.iv = 'year' THEN round(CAST(p.cents AS DECIMAL(20, 4)) / 1200, 2) END AS DECIMAL(18, 2)) AS mrr,
       CAST(k.trial_days AS INTEGER) AS trial_days, p.cents IS NULL AS unpriced
FROM k LEFT JOIN p ON p.price_key = k.price_key
