SELECT line_no, incident_number FROM (${cleaned_extract}) WHERE incident_number IS NOT NULL
