WITH raw AS (${raw_extract})
SELECT origin.line_no, read_incident_date AS incident_date, read_alarm_dttm AS alarm_dttm FROM (${read_cells})
