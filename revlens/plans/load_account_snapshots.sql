-- The snapshot history: one row per distinct snapshot id.
SELECT DISTINCT ON (snapshot_id) snapshot_id, account_id, captured_at, status, plan_type, mrr, employee_count, asset_count, updated_at
FROM account_snapshots
