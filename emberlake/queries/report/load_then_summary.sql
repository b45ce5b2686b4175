WITH staging AS MATERIALIZED (${staging_load}), facts AS (SELECT 1 WHERE false)
SELECT * FROM (${summary_metrics})
