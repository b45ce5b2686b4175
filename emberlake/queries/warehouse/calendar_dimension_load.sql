SELECT
    date_key,
    year(date_key)::INT AS year,
    quarter(date_key)::INT AS quarter,
    month(date_key)::INT AS month,
    day(date_key)::INT AS day,
    dayname(date_key) AS day_of_week,
    NULL::INT AS hour,
    NULL::INT AS minute
FROM (SELECT DISTINCT incident_datetime::DATE AS date_key FROM (${fitting_staged}) WHERE incident_datetime IS NOT NULL)
