SELECT DISTINCT {'delivered_at': delivered_at, 'delivery_id': delivery_id} AS origin, * EXCLUDE (delivered_at, delivery_id)
FROM incident_feed
