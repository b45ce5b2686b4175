SELECT {'line_no': line_no} AS origin, * EXCLUDE (line_no) FROM incident_extract
