WITH staged_incidents AS (${latest_deliveries})
SELECT * FROM (${monthly_trend})
