WITH raw AS (${raw_extract}),
kept AS (
    FROM (${read_cells})
    WHERE read_incident_number IS NOT NULL
    QUALIFY origin.line_no = min(origin.line_no) OVER (PARTITION BY read_incident_number)
)
SELECT
    read_incident_number AS incident_number,
    read_incident_date::DATE + date_trunc('second', read_alarm_dttm)::TIME AS incident_datetime,
    date_trunc('second', read_alarm_dttm) AS alarm_datetime,
    (read_alarm_dttm::DATE - read_incident_date::DATE)::INT AS days_off
FROM kept
WHERE days_off <> 0
