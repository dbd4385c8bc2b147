-- Rows that refer to an account stored twice, and the account of the same domain that stays.
WITH keyed AS (
    SELECT account_id, created_at, lower(regexp_replace(domain, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS domain
    FROM accounts
),
merged AS (
    SELECT account_id, first_value(account_id) OVER (PARTITION BY domain ORDER BY created_at, account_id) AS survivor
    FROM keyed WHERE domain <> '' QUALIFY account_id <> survivor
),
refs AS (
    SELECT 'contacts' AS table_name, contact_id AS row_id, account_id FROM contacts
    UNION ALL SELECT 'subscriptions', subscription_id, account_id FROM subscriptions
    UNION ALL SELECT 'crm_deals', deal_id, account_id FROM crm_deals
    UNION ALL SELECT 'account_snapshots', snapshot_id, account_id FROM account_snapshots
)
SELECT table_name, row_id, account_id AS old_account_id, survivor AS new_account_id FROM refs JOIN merged USING (account_id)
