-- Compares every pair of rows that are close enough in time.
WITH reports AS (SELECT *, epoch_us(incident_datetime) AS micros FROM (${located_rows})),
pairs AS (
    SELECT a.incident_number, b.incident_number AS earlier_number, (a.micros - b.micros) / 1e6 AS seconds_apart, ${metres_between} AS distance_m
    FROM reports a JOIN reports b ON b.micros BETWEEN a.micros - 600000000 AND a.micros
    WHERE (b.micros < a.micros OR b.incident_number < a.incident_number) AND distance_m <= 100
)
SELECT *, count(*) OVER (PARTITION BY incident_number) AS candidates
FROM pairs
QUALIFY row_number() OVER (PARTITION BY incident_number ORDER BY seconds_apart, earlier_number DESC) = 1
