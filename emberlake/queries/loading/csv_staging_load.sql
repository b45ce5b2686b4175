SELECT * EXCLUDE (file_name, line_no, header)
FROM (${cleaned_exports})
WHERE incident_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY incident_number ORDER BY file_name, line_no) = 1
