-- Tier required by each account's latest asset count and the overage beyond its plan.
WITH latest AS (
    SELECT account_id, plan_type, asset_count,
           row_number() OVER (PARTITION BY account_id ORDER BY captured_at DESC, snapshot_id DESC) AS rn
    FROM account_snapshots
    WHERE captured_at < TIMESTAMP '2024-07-01' AND asset_count IS NOT NULL
), priced AS (
    SELECT account_id, plan_type, asset_count,
           CASE WHEN asset_count <= 500 THEN 'Starter' WHEN asset_count <= 5000 THEN 'Pro' ELSE 'Enterprise' END AS required_tier,
           CASE lower(plan_type) WHEN 'free' THEN 500 WHEN 'starter' THEN 500 WHEN 'pro' THEN 5000 WHEN 'enterprise' THEN 10000 END AS included_assets,
           CASE lower(plan_type) WHEN 'free' THEN 0 WHEN 'starter' THEN 12000 WHEN 'pro' THEN 60000 WHEN 'enterprise' THEN 120000 END AS contract_value
    FROM latest WHERE rn = 1
)
SELECT account_id, plan_type, asset_count, required_tier, CAST(included_assets AS INTEGER) AS included_assets,
       CAST(round(CAST(greatest(asset_count - included_assets, 0) AS DECIMAL(20, 2)) * contract_value / included_assets, 2) AS DECIMAL(18, 2)) AS overage
FROM priced
