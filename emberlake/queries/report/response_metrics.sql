SELECT
    avg(number_units_responding) AS avg_units,
    median(property_loss) AS median_loss,
    avg((greatest(civilian_injuries, firefighter_injuries) > 0)::INT) AS injury_rate
FROM staged_incidents
