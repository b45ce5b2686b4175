WITH staged AS MATERIALIZED (SELECT * EXCLUDE (location_key) FROM (${location_dimension_load})),
changed AS (FROM staged EXCEPT SELECT * EXCLUDE (location_key) FROM prior_locations)
SELECT *, 'kept' AS change FROM prior_locations ANTI JOIN changed USING (address)
UNION ALL
SELECT location_key, changed.*, 'updated' FROM changed JOIN prior_locations USING (address)
UNION ALL
SELECT (SELECT coalesce(max(location_key), 0) FROM prior_locations) + row_number() OVER (ORDER BY address), *, 'inserted'
FROM changed ANTI JOIN prior_locations USING (address)
