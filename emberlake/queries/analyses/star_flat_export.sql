SELECT
    incident_id, date_time_key, year(date_time_key)::INT AS year, address, neighborhood, latitude, longitude,
    battalion_name, station_area, call_type, description, action_description, number_units_responding, property_loss_amount
FROM prior_facts
LEFT JOIN prior_locations USING (location_key)
LEFT JOIN prior_battalions USING (battalion_id)
LEFT JOIN prior_stations USING (station_id)
LEFT JOIN prior_call_types USING (call_type_id)
LEFT JOIN prior_situations USING (prime_situation_id)
LEFT JOIN prior_actions USING (action_taken_id)
