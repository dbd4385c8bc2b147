-- Every subscription charge with the account's snapshot status and plan valid at its date.
WITH c AS (
    SELECT DISTINCT b.charge_id, s.account_id, b.charge_date
    FROM billing_charges b JOIN subscriptions s ON s.subscription_id = b.subscription_id
), v AS (
    SELECT c.charge_id, c.account_id, c.charge_date, a.status, a.plan_type,
           row_number() OVER (PARTITION BY c.charge_id ORDER BY a.captured_at DESC, a.snapshot_id DESC) AS rn
    FROM c LEFT JOIN account_snapshots a ON a.account_id = c.account_id AND a.captured_at <= CAST(c.charge_date AS TIMESTAMP)
)
SELECT charge_id, account_id, charge_date, status, plan_type FROM v WHERE rn = 1
