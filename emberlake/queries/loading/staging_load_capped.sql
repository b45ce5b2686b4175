SELECT * EXCLUDE (line_no)
FROM (FROM (${cleaned_extract}) ORDER BY line_no LIMIT 10000)
WHERE incident_number IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY incident_number)
