-- Touches on known channels with a normalised e-mail and the paid flag.
SELECT touch_id, nullif(lower(regexp_replace(email, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '') AS email, channel, campaign, touched_at, cost,
       channel IN ('paid_search', 'paid_social') AS is_paid
FROM marketing_touches
WHERE channel IN ('paid_search', 'paid_social', 'email', 'organic', 'referral', 'direct')
