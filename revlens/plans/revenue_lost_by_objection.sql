-- Lost or stalled deals and their value per objection of each deal's latest call.
WITH calls AS (
    SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY call_date DESC, call_id DESC) AS rn
    FROM sales_calls WHERE deal_id IS NOT NULL AND deal_id IN (SELECT deal_id FROM crm_deals)
), latest AS (
    SELECT deal_id, objection_raised,
           CASE WHEN (contains(objection_raised, 'GCP') OR contains(objection_raised, 'SOC 2')) AND call_type IN ('negotiation', 'closing') THEN 'closed_lost'
                WHEN (contains(objection_raised, 'GCP') OR contains(objection_raised, 'SOC 2')) AND call_type IN ('discovery', 'demo', 'follow_up') THEN 'stalled'
                ELSE outcome END AS resolved
    FROM calls WHERE rn = 1
)
SELECT l.objection_raised AS objection, count(*) AS deals,
       CAST(coalesce(sum(TRY_CAST(trim(d.amount) AS DECIMAL(18, 2))), 0) AS DECIMAL(18, 2)) AS lost_value
FROM latest l JOIN crm_deals d USING (deal_id)
WHERE l.resolved IN ('closed_lost', 'stalled')
GROUP BY l.objection_raised
