WITH raw AS (${raw_deliveries})
SELECT *
FROM (SELECT delivered_at::DATE AS day, count(*) AS rows_read FROM incident_feed GROUP BY ALL)
JOIN (
    SELECT
        origin.delivered_at::DATE AS day,
        count(*) AS deliveries,
        count(*) FILTER (incident_number IS NULL) AS keyless,
        count(*) FILTER (read_incident_date IS NULL OR read_alarm_dttm IS NULL) AS undated,
        count(*) FILTER (read_point IS NULL) AS unplaced,
        count(estimated_property_loss) FILTER (read_estimated_property_loss IS NULL) AS unreadable_loss
    FROM (${read_cells})
    GROUP BY ALL
) USING (day)
