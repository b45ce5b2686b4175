SELECT incident_extract.* REPLACE (kept.incident_number AS incident_number)
FROM incident_extract
JOIN (SELECT incident_number, min(line_no) AS line_no FROM (${drop_null_keys}) GROUP BY ALL) kept USING (line_no)
