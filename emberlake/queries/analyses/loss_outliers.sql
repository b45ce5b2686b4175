SELECT
    incident_number,
    prime_situation,
    property_loss,
    quartiles[2] + 3 * (quartiles[2] - quartiles[1]) AS fence
FROM (
    SELECT *, quantile_cont(property_loss, [0.25, 0.75]) OVER (PARTITION BY prime_situation) AS quartiles
    FROM staged_incidents
    WHERE property_loss > 0
)
WHERE property_loss > fence
