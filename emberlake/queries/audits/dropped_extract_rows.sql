WITH raw AS (${raw_extract}),
contents AS (SELECT origin.line_no, to_json([*COLUMNS(* EXCLUDE (origin, incident_number))]) AS content FROM (${missing_as_null}))
SELECT
    line_no,
    incident_number,
    CASE WHEN incident_number IS NULL THEN 'no_key' WHEN content = first(content) OVER versions THEN 'copy' ELSE 'conflict' END AS reason,
    IF(incident_number IS NULL, NULL, first(line_no) OVER versions) AS kept_line_no
FROM (${cleaned_extract}) JOIN contents USING (line_no)
WINDOW versions AS (PARTITION BY incident_number ORDER BY line_no)
QUALIFY kept_line_no IS DISTINCT FROM line_no
