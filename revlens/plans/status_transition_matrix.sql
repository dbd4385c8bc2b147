-- Status and plan moves between consecutive snapshots of each account, with shares and the allowed flag.
WITH st AS (
    SELECT 'status' AS attribute, lag(status) OVER (PARTITION BY account_id ORDER BY captured_at, snapshot_id) AS from_value, status AS to_value
    FROM account_snapshots WHERE status IS NOT NULL
), pl AS (
    SELECT 'plan' AS attribute, lag(plan_type) OVER (PARTITION BY account_id ORDER BY captured_at, snapshot_id) AS from_value, plan_type AS to_value
    FROM account_snapshots
), moves AS (
    SELECT attribute, from_value, to_value, count(*) AS moves
    FROM (SELECT * FROM st UNION ALL SELECT * FROM pl) WHERE from_value IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT attribute, from_value, to_value, moves,
       CAST(moves AS DOUBLE) / sum(moves) OVER (PARTITION BY attribute, from_value) AS share,
       CASE WHEN from_value = to_value THEN true
            WHEN attribute = 'status' THEN (from_value, to_value) IN (('Trial', 'Active'), ('Trial', 'Churned'), ('Active', 'At Risk'), ('At Risk', 'Churned'), ('At Risk', 'Active'))
                 OR (from_value NOT IN ('Trial', 'Active', 'At Risk', 'Churned') AND to_value = 'Active')
            ELSE (from_value, to_value) IN (('Free', 'Starter'), ('Starter', 'Pro'), ('Pro', 'Enterprise')) END AS allowed
FROM moves
