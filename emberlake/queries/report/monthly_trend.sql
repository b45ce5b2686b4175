SELECT
    date_trunc('month', incident_datetime)::TIMESTAMP AS month,
    count(*) AS incidents,
    sum(property_loss) AS total_loss,
    avg(number_units_responding) AS avg_units
FROM staged_incidents
GROUP BY ALL
