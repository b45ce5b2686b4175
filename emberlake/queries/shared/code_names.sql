WITH fitting AS (${fitting_staged})
SELECT DISTINCT * FROM (
    SELECT 'battalion' AS dimension, battalion AS name FROM fitting
    UNION ALL SELECT 'station', station_area FROM fitting
    UNION ALL SELECT 'situation', prime_situation FROM fitting
    UNION ALL SELECT 'action', unnest(actions_taken) FROM fitting
)
WHERE name IS NOT NULL
