-- CRM deals with the amount text read as money and open, won and lost flags.
SELECT deal_id, account_id, contact_id, deal_name,
       CASE WHEN regexp_full_match(regexp_replace(amount, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(amount, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DECIMAL(18, 2)) END AS amount_value,
       deal_stage, deal_stage NOT IN ('closedwon', 'closedlost') AS is_open, deal_stage = 'closedwon' AS is_won,
       deal_stage = 'closedlost' AS is_lost, created_at, close_date
FROM crm_deals
