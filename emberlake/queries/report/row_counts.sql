SELECT 'incident_extract' AS table_name, count(*) AS row_count FROM incident_extract
UNION ALL SELECT 'staged_incidents', count(*) FROM staged_incidents
UNION ALL SELECT 'prior_facts', count(*) FROM prior_facts
