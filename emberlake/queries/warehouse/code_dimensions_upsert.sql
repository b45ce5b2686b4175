WITH stored(dimension, id, name) AS (
    SELECT 'battalion', battalion_id, battalion_name FROM prior_battalions
    UNION ALL SELECT 'station', station_id, station_area FROM prior_stations
    UNION ALL SELECT 'situation', prime_situation_id, description FROM prior_situations
    UNION ALL SELECT 'action', action_taken_id, action_description FROM prior_actions
)
SELECT *, false AS is_new FROM stored
UNION ALL
SELECT dimension, coalesce(largest, 0) + row_number() OVER (PARTITION BY dimension ORDER BY name), name, true
FROM (${code_names})
ANTI JOIN stored USING (dimension, name)
LEFT JOIN (SELECT dimension, max(id) AS largest FROM stored GROUP BY dimension) USING (dimension)
