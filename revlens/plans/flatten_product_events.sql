-- Product event properties as typed columns; identify events read plan and company from $set when present.
WITH e AS (
    SELECT DISTINCT ON (event_id) event_id, distinct_id, event, ts, properties,
           CASE WHEN event = '$identify' AND json_valid(properties) AND json_type(properties) = 'OBJECT'
                     AND json_type(properties, '$."$set"') = 'OBJECT' THEN CAST(json_extract(properties, '$."$set"') AS VARCHAR)
                ELSE properties END AS person_props
    FROM product_events
)
SELECT event_id, distinct_id, event, ts, (CASE WHEN (json_valid(properties) AND json_type(properties) = 'OBJECT') AND json_type(properties, '$."feature_category"') = 'VARCHAR' THEN json_extract_string(properties, '$."feature_category"') END) AS feature_category, (CASE WHEN (json_valid(properties) AND json_type(properties) = 'OBJECT') AND json_type(properties, '$."feature_action"') = 'VARCHAR' THEN json_extract_string(properties, '$."feature_action"') END) AS feature_action,
       coalesce((CASE WHEN (json_valid(properties) AND json_type(properties) = 'OBJECT') AND json_type(properties, '$."feature_name"') = 'VARCHAR' THEN json_extract_string(properties, '$."feature_name"') END), (CASE WHEN (json_valid(properties) AND json_type(properties) = 'OBJECT') AND json_type(properties, '$."feature_category"') = 'VARCHAR' THEN json_extract_string(properties, '$."feature_category"') END) || '_' || (CASE WHEN (json_valid(properties) AND json_type(properties) = 'OBJECT') AND json_type(properties, '$."feature_action"') = 'VARCHAR' THEN json_extract_string(properties, '$."feature_action"') END)) AS feature_name,
       (CASE WHEN (json_valid(properties) AND json_type(properties) = 'OBJECT') AND json_type(properties, '$."load_time_ms"') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(properties, '$."load_time_ms"') AS BIGINT) END) AS load_time_ms, (CASE WHEN (json_valid(person_props) AND json_type(person_props) = 'OBJECT') AND json_type(person_props, '$."plan"') = 'VARCHAR' THEN json_extract_string(person_props, '$."plan"') END) AS plan, (CASE WHEN (json_valid(person_props) AND json_type(person_props) = 'OBJECT') AND json_type(person_props, '$."company"') = 'VARCHAR' THEN json_extract_string(person_props, '$."company"') END) AS company,
       CAST((CASE WHEN (json_valid(properties) AND json_type(properties) = 'OBJECT') AND json_type(properties, '$."score"') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(properties, '$."score"') AS BIGINT) END) AS INTEGER) AS score
FROM e
