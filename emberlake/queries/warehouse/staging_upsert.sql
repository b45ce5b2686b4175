WITH winners AS MATERIALIZED (${latest_deliveries})
SELECT *, IF(incident_number IN (SELECT incident_number FROM staged_incidents), 'updated', 'inserted') AS change FROM winners
UNION ALL
SELECT *, 'kept' FROM staged_incidents ANTI JOIN winners USING (incident_number)
