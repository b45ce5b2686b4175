WITH unmatched(column_name, key_value) AS (
    SELECT 'location_key', location_key FROM prior_facts ANTI JOIN prior_locations USING (location_key)
    UNION ALL SELECT 'battalion_id', battalion_id FROM prior_facts ANTI JOIN prior_battalions USING (battalion_id)
    UNION ALL SELECT 'station_id', station_id FROM prior_facts ANTI JOIN prior_stations USING (station_id)
    UNION ALL SELECT 'call_type_id', call_type_id FROM prior_facts ANTI JOIN prior_call_types USING (call_type_id)
    UNION ALL SELECT 'prime_situation_id', prime_situation_id FROM prior_facts ANTI JOIN prior_situations USING (prime_situation_id)
    UNION ALL SELECT 'action_taken_id', action_taken_id FROM prior_facts ANTI JOIN prior_actions USING (action_taken_id)
)
SELECT *, count(*) AS row_count FROM unmatched WHERE key_value IS NOT NULL GROUP BY ALL
