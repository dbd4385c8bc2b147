-- Orphaned references and repeated keys per check.
SELECT 'orphan:contacts.account_id' AS check_name, count(*) AS violations FROM contacts WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
UNION ALL
SELECT 'orphan:account_snapshots.account_id' AS check_name, count(*) AS violations FROM account_snapshots WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
UNION ALL
SELECT 'orphan:subscriptions.account_id' AS check_name, count(*) AS violations FROM subscriptions WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
UNION ALL
SELECT 'orphan:crm_deals.account_id' AS check_name, count(*) AS violations FROM crm_deals WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
UNION ALL
SELECT 'orphan:crm_deals.contact_id' AS check_name, count(*) AS violations FROM crm_deals WHERE contact_id IS NOT NULL AND contact_id NOT IN (SELECT contact_id FROM contacts WHERE contact_id IS NOT NULL)
UNION ALL
SELECT 'orphan:billing_charges.subscription_id' AS check_name, count(*) AS violations FROM billing_charges WHERE subscription_id IS NOT NULL AND subscription_id NOT IN (SELECT subscription_id FROM subscriptions WHERE subscription_id IS NOT NULL)
UNION ALL
SELECT 'orphan:sales_calls.deal_id' AS check_name, count(*) AS violations FROM sales_calls WHERE deal_id IS NOT NULL AND deal_id NOT IN (SELECT deal_id FROM crm_deals WHERE deal_id IS NOT NULL)
UNION ALL
SELECT 'duplicate:accounts.domain', count(lower(regexp_replace(domain, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))) - count(DISTINCT lower(regexp_replace(domain, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))) FROM accounts
UNION ALL
SELECT 'duplicate:contacts.email', count(lower(regexp_replace(email, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))) - count(DISTINCT lower(regexp_replace(email, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))) FROM contacts
UNION ALL
SELECT 'duplicate:product_events.event_id', count(event_id) - count(DISTINCT event_id) FROM product_events
UNION ALL
SELECT 'duplicate:billing_charges.charge_id', count(charge_id) - count(DISTINCT charge_id) FROM billing_charges
UNION ALL
SELECT 'duplicate:gateway_requests.request_id', count(request_id) - count(DISTINCT request_id) FROM gateway_requests
UNION ALL
SELECT 'duplicate:ad_conversions.event_id', count(event_id) - count(DISTINCT event_id) FROM ad_conversions
