WITH keys(table_name, column_name, key_value) AS (
    SELECT 'incident_extract', 'incident_number', incident_number FROM (${cleaned_extract})
    UNION ALL SELECT 'incident_feed', 'delivery_id', delivery_id::VARCHAR FROM incident_feed
    UNION ALL SELECT 'staged_incidents', 'incident_number', incident_number FROM staged_incidents
    UNION ALL SELECT 'prior_facts', 'incident_id', incident_id::VARCHAR FROM prior_facts
    UNION ALL SELECT 'prior_locations', 'address', address FROM prior_locations
)
SELECT *, IF(key_value IS NULL, 'null_key', 'repeated_key') AS rule, count(*) AS row_count
FROM keys
GROUP BY table_name, column_name, key_value
HAVING key_value IS NULL OR count(*) > 1
