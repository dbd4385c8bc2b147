-- Lead-score band and marketing channel of every contact.
SELECT contact_id, lead_score,
       CASE WHEN lead_score IS NULL THEN NULL WHEN lead_score >= 70 THEN 'customer' WHEN lead_score >= 45 THEN 'salesqualifiedlead'
            WHEN lead_score >= 25 THEN 'marketingqualifiedlead' ELSE 'lead' END AS score_stage,
       CASE lower(regexp_replace(raw_source, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) WHEN 'google' THEN 'PAID_SEARCH' WHEN 'linkedin' THEN 'PAID_SOCIAL' WHEN 'organic' THEN 'ORGANIC_SEARCH'
            WHEN 'referral' THEN 'REFERRALS' WHEN 'g2' THEN 'REFERRALS' WHEN 'capterra' THEN 'REFERRALS'
            WHEN 'direct' THEN 'DIRECT_TRAFFIC' WHEN 'newsletter' THEN 'EMAIL_MARKETING' ELSE 'OTHER_CAMPAIGNS' END AS channel
FROM contacts
