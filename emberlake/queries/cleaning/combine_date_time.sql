SELECT line_no, incident_datetime FROM (${cleaned_extract})
