WITH reports AS (
    SELECT DISTINCT incident_number, battalion, incident_datetime
    FROM (${cleaned_deliveries})
    WHERE incident_number IS NOT NULL AND incident_datetime IS NOT NULL
),
periods AS (
    SELECT battalion, time_bucket(INTERVAL 6 HOUR, incident_datetime) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM reports
)
SELECT battalion, window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS incidents FROM periods GROUP BY ALL
