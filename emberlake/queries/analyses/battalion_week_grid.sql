WITH timed AS (FROM staged_incidents WHERE incident_datetime IS NOT NULL),
grid AS (
    SELECT battalion, total, (slot // 24 + 1)::INT AS weekday, (slot % 24)::INT AS hour
    FROM (SELECT battalion, count(*) AS total, unnest(range(168)) AS slot FROM timed GROUP BY battalion)
)
SELECT grid.battalion, weekday, hour, count(incident_number) AS incidents, incidents / total AS share
FROM grid LEFT JOIN timed
    ON timed.battalion IS NOT DISTINCT FROM grid.battalion AND isodow(incident_datetime) = weekday AND hour(incident_datetime) = hour
GROUP BY grid.battalion, weekday, hour, total
