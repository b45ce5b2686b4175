-- CSV does not tell empty text from null.
SELECT line_no, nullif(COLUMNS(* EXCLUDE (line_no)), '') AS "\0" FROM incident_extract
