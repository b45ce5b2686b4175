SELECT * EXCLUDE (line_no)
FROM (${cleaned_extract})
WHERE incident_number IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY incident_number)
