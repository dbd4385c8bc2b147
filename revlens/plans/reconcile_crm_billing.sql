-- Won deals without a live subscription, and live subscriptions without a won deal.
WITH won AS (
    SELECT DISTINCT account_id FROM crm_deals WHERE deal_stage = 'closedwon' AND account_id IS NOT NULL
), live AS (
    SELECT DISTINCT account_id FROM subscriptions
    WHERE started_at < TIMESTAMP '2024-07-01' AND (canceled_at IS NULL OR canceled_at >= TIMESTAMP '2024-07-01')
      AND account_id IS NOT NULL
)
SELECT account_id, 'won_without_subscription' AS issue FROM won WHERE account_id NOT IN (SELECT account_id FROM live)
UNION ALL
SELECT account_id, 'subscription_without_won_deal' AS issue FROM live WHERE account_id NOT IN (SELECT account_id FROM won)
