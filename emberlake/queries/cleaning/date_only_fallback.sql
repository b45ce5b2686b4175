SELECT file_name, line_no, incident_datetime FROM (${cleaned_exports})
