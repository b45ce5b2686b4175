-- Compares every pair of rows whose latitudes are close enough.
WITH located AS (${located_rows}),
votes AS (
    SELECT a.incident_number, b.neighborhood_district, ${metres_between} AS apart, min(apart) OVER (PARTITION BY a.incident_number) AS distance_m
    FROM located a JOIN located b ON b.latitude BETWEEN a.latitude - 0.003 AND a.latitude + 0.003
    WHERE a.neighborhood_district IS NULL AND b.neighborhood_district IS NOT NULL
    QUALIFY distance_m <= 250 AND apart <= distance_m + 0.001
),
winners AS (
    SELECT DISTINCT ON (incident_number) incident_number, neighborhood_district, distance_m
    FROM votes
    GROUP BY incident_number, neighborhood_district, distance_m
    ORDER BY count(*) DESC, neighborhood_district
)
SELECT incident_number, winners.neighborhood_district, distance_m
FROM located LEFT JOIN winners USING (incident_number)
WHERE located.neighborhood_district IS NULL
