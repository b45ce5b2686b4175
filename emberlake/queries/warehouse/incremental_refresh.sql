WITH staging AS MATERIALIZED (${latest_deliveries}), fitting AS MATERIALIZED (${fitting_rows})
SELECT
    incident_id,
    IF(incident_id IN (SELECT incident_id FROM prior_facts), 'updated', 'inserted') AS change,
    date_time_key, property_loss_amount, address, battalion_name, station_area, description, action_description
FROM (${named_facts})
