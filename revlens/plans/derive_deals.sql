-- One CRM deal per account from its plan and MRR.
SELECT account_id,
       company_name || ' — ' || upper(substr(plan_name, 1, 1)) || lower(substr(plan_name, 2)) || ' Plan' AS deal_name,
       CAST(greatest(coalesce(floor(mrr * 12), 4999), 4999) AS BIGINT) AS amount,
       DATE '2024-07-31' AS close_date,
       CASE WHEN lifecycle_stage = 'new_lead' THEN 'newbusiness' ELSE 'existingbusiness' END AS deal_type,
       CASE WHEN lifecycle_stage IN ('at_risk', 'stalled') THEN 'high' ELSE 'medium' END AS priority
FROM accounts
