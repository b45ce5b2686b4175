-- The severity levels, and the loss below which each of the two middle ones ends.
SELECT incident_number, property_loss, CASE
    WHEN property_loss = 0 THEN 'No losses'
    WHEN property_loss < 1000 THEN 'Low'
    WHEN property_loss < 10000 THEN 'Medium'
    ELSE 'High'
END AS severity_level
FROM staged_incidents
