WITH calls AS (FROM (${timed_calls}) WHERE station_area IS NOT NULL),
on_arrival AS (
    SELECT a.station_area, a.incident_datetime, count(*) AS open_calls
    FROM calls a JOIN calls b
        ON a.station_area = b.station_area
        AND b.incident_datetime <= a.incident_datetime
        AND coalesce(b.closed_at, b.incident_datetime + INTERVAL 30 MINUTES) > a.incident_datetime
    GROUP BY a.incident_number, a.station_area, a.incident_datetime
)
SELECT
    station_area,
    count(*) AS incidents,
    count(*) FILTER (open_calls > 1) AS overlapping,
    overlapping / incidents AS overlap_share,
    max(open_calls) AS peak_calls,
    first(incident_datetime ORDER BY open_calls DESC, incident_datetime DESC) AS last_peak_at
FROM on_arrival
GROUP BY station_area
