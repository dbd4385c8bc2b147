-- Accounts patched from their latest snapshot before 2024-07-01: plan, MRR, headcount and updated_at.
WITH s AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY captured_at DESC, snapshot_id DESC) AS rn
        FROM account_snapshots WHERE captured_at < TIMESTAMP '2024-07-01'
    ) WHERE rn = 1
)
SELECT a.account_id, a.domain, a.lifecycle_stage,
       CASE WHEN s.account_id IS NOT NULL THEN lower(s.plan_type) ELSE a.plan_name END AS plan_name,
       CASE WHEN s.account_id IS NOT NULL THEN s.mrr ELSE a.mrr END AS mrr,
       CASE WHEN s.account_id IS NOT NULL THEN s.employee_count ELSE a.employee_count END AS employee_count,
       a.created_at,
       CASE WHEN s.account_id IS NOT NULL THEN TIMESTAMP '2024-07-01' ELSE a.updated_at END AS updated_at
FROM accounts a LEFT JOIN s ON s.account_id = a.account_id
