-- The timed incidents with those of their control room times that lie within a day after the alarm.
SELECT
    staged.*,
    IF(arrived_at > incident_datetime AND arrived_at <= incident_datetime + INTERVAL 1 DAY, arrived_at, NULL) AS arrived_at,
    IF(closed_at > incident_datetime AND closed_at <= incident_datetime + INTERVAL 1 DAY, closed_at, NULL) AS closed_at
FROM staged_incidents staged LEFT JOIN incident_times ON incident_id::VARCHAR = incident_number
WHERE incident_datetime IS NOT NULL
