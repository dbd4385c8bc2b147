-- Ideal-customer-profile fit of every account.
SELECT account_id, employee_count, industry,
       CASE WHEN coalesce(employee_count < 50, false) OR coalesce(lower(trim(industry)) IN ('government', 'defense'), false) THEN 'disqualified'
            WHEN coalesce(employee_count BETWEEN 200 AND 5000, false) AND coalesce(lower(trim(industry)) IN ('fintech', 'healthcare', 'saas'), false) THEN 'target'
            ELSE 'other' END AS fit
FROM accounts
