-- Typed association edges whose both ends exist.
SELECT DISTINCT 'contact' AS from_type, c.contact_id AS from_id, 'company' AS to_type, c.account_id AS to_id, 279 AS association_type
FROM contacts c WHERE c.account_id IN (SELECT account_id FROM accounts)
UNION
SELECT DISTINCT 'deal', d.deal_id, 'contact', d.contact_id, 3 FROM crm_deals d WHERE d.contact_id IN (SELECT contact_id FROM contacts)
UNION
SELECT DISTINCT 'deal', d.deal_id, 'company', d.account_id, 5 FROM crm_deals d WHERE d.account_id IN (SELECT account_id FROM accounts)
