SELECT
    dimension,
    row_number() OVER (PARTITION BY dimension ORDER BY incidents DESC, category NULLS LAST)::INT AS position,
    category,
    incidents
FROM (
    SELECT 'battalion' AS dimension, battalion AS category, count(*) AS incidents FROM staged_incidents GROUP BY ALL
    UNION ALL
    SELECT 'supervisor_district', supervisor_district, count(*) FROM staged_incidents GROUP BY ALL
)
QUALIFY position <= 5
