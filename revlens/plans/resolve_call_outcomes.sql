-- Deal stage and resolved outcome of every call.
WITH c AS (
    SELECT *, coalesce(contains(objection_raised, 'GCP') OR contains(objection_raised, 'SOC 2'), false) AS blocked FROM sales_calls
), r AS (
    SELECT call_id, next_step,
           CASE call_type WHEN 'discovery' THEN 'Qualified Lead' WHEN 'demo' THEN 'Demo Scheduled' WHEN 'follow_up' THEN 'Proposal Sent'
                WHEN 'negotiation' THEN 'Negotiation' WHEN 'closing' THEN 'Closed Won' ELSE 'Unknown' END AS derived_stage,
           CASE WHEN blocked AND call_type IN ('negotiation', 'closing') THEN 'closed_lost'
                WHEN blocked AND call_type IN ('discovery', 'demo', 'follow_up') THEN 'stalled' ELSE outcome END AS resolved_outcome
    FROM c
)
SELECT call_id, derived_stage, resolved_outcome,
       CASE WHEN resolved_outcome = 'closed_lost' THEN 'No action — closed lost' ELSE next_step END AS next_step
FROM r
