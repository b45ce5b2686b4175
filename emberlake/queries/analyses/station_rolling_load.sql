WITH days AS (
    SELECT station_area, incident_datetime::DATE AS day, count(*) AS incidents, sum(number_units_responding) AS units
    FROM staged_incidents
    WHERE incident_datetime IS NOT NULL AND station_area IS NOT NULL
    GROUP BY ALL
)
SELECT
    d.station_area,
    d.day,
    d.incidents,
    (sum(o.incidents) FILTER (d.day - o.day < 7))::BIGINT AS incidents_7d,
    sum(o.incidents)::BIGINT AS incidents_28d,
    (sum(o.units) FILTER (d.day - o.day < 7))::BIGINT AS units_7d
FROM days d JOIN days o ON o.station_area = d.station_area AND d.day - o.day BETWEEN 0 AND 27
GROUP BY ALL
