SELECT * EXCLUDE (delivered_at)
FROM (${cleaned_deliveries})
WHERE incident_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY incident_number ORDER BY delivered_at, delivery_id) = 1
