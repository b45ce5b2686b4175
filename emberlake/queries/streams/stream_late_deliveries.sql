SELECT
    delivery_id,
    incident_number,
    incident_datetime,
    date_sub('second', incident_datetime, date_trunc('second', delivered_at)) AS lag_seconds,
    CASE
        WHEN lag_seconds IS NULL THEN 'undated'
        WHEN lag_seconds < 0 THEN 'future'
        WHEN lag_seconds <= 86400 THEN 'on_time'
        ELSE 'late'
    END AS route
FROM (${cleaned_deliveries})
