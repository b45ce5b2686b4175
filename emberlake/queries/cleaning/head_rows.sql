SELECT * FROM incident_extract ORDER BY line_no LIMIT 10000
