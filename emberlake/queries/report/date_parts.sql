SELECT
    incident_number,
    incident_datetime::DATE AS date,
    date_trunc('month', incident_datetime)::TIMESTAMP AS month,
    hour(incident_datetime)::INT AS hour,
    rpad(dayname(incident_datetime), 9, ' ') AS day_of_week
FROM staged_incidents
