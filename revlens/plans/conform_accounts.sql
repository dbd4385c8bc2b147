-- Lifecycle stage of every account in each layer's vocabulary, and annual revenue.
SELECT account_id,
       CASE lifecycle_stage WHEN 'new_lead' THEN 'lead' WHEN 'trial' THEN 'marketingqualifiedlead'
            WHEN 'active' THEN 'customer' WHEN 'at_risk' THEN 'customer' WHEN 'stalled' THEN 'salesqualifiedlead'
            WHEN 'won' THEN 'customer' WHEN 'churned' THEN 'other' ELSE 'lead' END AS crm_company_stage,
       CASE lifecycle_stage WHEN 'new_lead' THEN 'salesqualifiedlead' WHEN 'trial' THEN 'marketingqualifiedlead'
            WHEN 'active' THEN 'customer' WHEN 'at_risk' THEN 'customer' WHEN 'stalled' THEN 'salesqualifiedlead'
            WHEN 'won' THEN 'customer' WHEN 'churned' THEN 'other' ELSE 'marketingqualifiedlead' END AS crm_contact_stage,
       CASE WHEN lifecycle_stage IN ('active', 'at_risk') THEN 'OPEN_DEAL' ELSE 'IN_PROGRESS' END AS lead_status,
       CASE WHEN lifecycle_stage IN ('active', 'at_risk', 'won') THEN 'PARTNER' ELSE 'PROSPECT' END AS company_type,
       CASE lifecycle_stage WHEN 'new_lead' THEN 'Trial' WHEN 'at_risk' THEN 'At Risk' WHEN 'stalled' THEN 'Trial'
            WHEN 'churned' THEN 'Churned' ELSE 'Active' END AS app_status,
       CAST(floor(mrr * 12) AS BIGINT) AS annual_revenue
FROM accounts
