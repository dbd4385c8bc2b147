-- Leads, MQL share, SQLs and won deals per SQL for each marketing channel.
WITH leads AS (
    SELECT contact_id, lifecycle_stage,
           CASE lower(regexp_replace(raw_source, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))
                WHEN 'google' THEN 'PAID_SEARCH' WHEN 'linkedin' THEN 'PAID_SOCIAL' WHEN 'organic' THEN 'ORGANIC_SEARCH'
                WHEN 'referral' THEN 'REFERRALS' WHEN 'g2' THEN 'REFERRALS' WHEN 'capterra' THEN 'REFERRALS'
                WHEN 'direct' THEN 'DIRECT_TRAFFIC' WHEN 'newsletter' THEN 'EMAIL_MARKETING'
                ELSE 'OTHER_CAMPAIGNS' END AS channel,
           contact_id IN (SELECT contact_id FROM crm_deals WHERE deal_stage = 'closedwon' AND contact_id IS NOT NULL) AS won
    FROM contacts
), agg AS (
    SELECT channel, count(*) AS leads,
           count(*) FILTER (WHERE lifecycle_stage IN ('marketingqualifiedlead', 'salesqualifiedlead', 'customer')) AS mqls,
           count(*) FILTER (WHERE lifecycle_stage IN ('salesqualifiedlead', 'customer')) AS sqls,
           count(*) FILTER (WHERE won) AS won
    FROM leads GROUP BY channel
)
SELECT channel, leads, mqls, CASE WHEN leads <> 0 THEN CAST(mqls AS DOUBLE) / leads END AS mql_rate,
       sqls, won, CASE WHEN sqls <> 0 THEN CAST(won AS DOUBLE) / sqls END AS won_per_sql
FROM agg
