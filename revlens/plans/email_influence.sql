-- Win rate of closed deals with and without an e-mail touch to their contact while open.
WITH deals AS (
    SELECT d.deal_id, d.deal_stage, d.created_at, d.close_date, lower(regexp_replace(c.email, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS person
    FROM crm_deals d LEFT JOIN contacts c ON c.contact_id = d.contact_id
    WHERE d.deal_stage IN ('closedwon', 'closedlost')
), touch AS (
    SELECT lower(regexp_replace(email, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS person, touched_at FROM marketing_touches WHERE channel = 'email'
), flagged AS (
    SELECT d.deal_id, d.deal_stage,
           EXISTS (SELECT 1 FROM touch t WHERE t.person = d.person AND t.touched_at >= d.created_at
                   AND t.touched_at <= d.close_date + INTERVAL 1 DAY) AS has_email_touch
    FROM deals d
)
SELECT has_email_touch, count(*) AS closed_deals, count(*) FILTER (WHERE deal_stage = 'closedwon') AS won_deals,
       CAST(count(*) FILTER (WHERE deal_stage = 'closedwon') AS DOUBLE) / count(*) AS win_rate
FROM flagged GROUP BY has_email_touch
