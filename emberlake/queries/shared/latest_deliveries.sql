SELECT * EXCLUDE (delivered_at, delivery_id)
FROM (${cleaned_deliveries})
WHERE incident_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY incident_number ORDER BY delivered_at DESC, delivery_id DESC) = 1
