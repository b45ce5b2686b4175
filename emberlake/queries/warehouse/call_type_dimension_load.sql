SELECT incident_number, IF(name IS NULL, NULL, dense_rank() OVER (ORDER BY name)) AS call_type_id, name AS call_type
FROM (
    SELECT incident_number, IF(call_type NOT IN ('', ${null_token_list}) AND length(call_type) <= 100, call_type, NULL) AS name
    FROM (${dedup_keep_first})
)
