-- Every deal moved one stage forward along the pipeline.
WITH d AS (
    SELECT deal_id, deal_stage AS old_stage,
           CASE deal_stage WHEN 'appointmentscheduled' THEN 'qualifiedtobuy' WHEN 'qualifiedtobuy' THEN 'presentationscheduled'
                WHEN 'presentationscheduled' THEN 'decisionmakerboughtin' WHEN 'decisionmakerboughtin' THEN 'contractsent'
                WHEN 'contractsent' THEN 'closedwon' ELSE deal_stage END AS new_stage
    FROM crm_deals
)
SELECT deal_id, old_stage, new_stage, coalesce(new_stage IS DISTINCT FROM old_stage, false) AS changed FROM d
