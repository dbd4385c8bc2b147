-- Open deals whose account has no contact titled CISO.
SELECT deal_id, account_id, deal_stage FROM crm_deals d
WHERE NOT coalesce(deal_stage IN ('closedwon', 'closedlost'), false) AND account_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM contacts c WHERE c.account_id = d.account_id AND lower(regexp_replace(c.job_title, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = 'ciso')
