SELECT number_units_responding, floor(property_loss / 1000) * 1000 AS loss_from, count(*) AS incidents
FROM staged_incidents
GROUP BY ALL
