-- Valid subscriptions, latest row per id, with the churn date taken from canceled_at.
SELECT subscription_id, account_id, plan_name, billing_cycle, status, mrr AS monthly_mrr, trial_days, started_at, ends_at,
       CAST(canceled_at AS DATE) AS churned_on
FROM (
    SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY updated_at DESC) AS rn
    FROM subscriptions
    WHERE plan_name IS NOT NULL AND status IN ('active', 'trialing', 'past_due', 'canceled')
) WHERE rn = 1
