SELECT
    row_number() OVER (ORDER BY count(*) DESC, neighborhood_district)::INT AS position,
    neighborhood_district,
    count(*) AS incidents,
    avg(property_loss) AS avg_loss,
    (sum(civilian_injuries) + sum(firefighter_injuries))::BIGINT AS total_injuries
FROM staged_incidents
WHERE neighborhood_district IS NOT NULL
GROUP BY neighborhood_district
