-- Company snapshots collapsed into versions of status, plan and MRR.
WITH s AS (
    SELECT *, row_number() OVER w = 1
              OR status IS DISTINCT FROM lag(status) OVER w
              OR plan_type IS DISTINCT FROM lag(plan_type) OVER w
              OR mrr IS DISTINCT FROM lag(mrr) OVER w AS new_version
    FROM account_snapshots WINDOW w AS (PARTITION BY account_id ORDER BY captured_at, snapshot_id)
), v AS (
    SELECT account_id, captured_at AS valid_from,
           lead(captured_at) OVER (PARTITION BY account_id ORDER BY captured_at, snapshot_id) AS valid_to, status, plan_type, mrr
    FROM s WHERE new_version
)
SELECT account_id, valid_from, valid_to, valid_to IS NULL AS is_current, status, plan_type, mrr FROM v
