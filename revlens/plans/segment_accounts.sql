-- Accounts in the at_risk and stalled stages.
SELECT account_id, company_name, domain, lifecycle_stage FROM accounts WHERE lifecycle_stage IN ('at_risk', 'stalled')
