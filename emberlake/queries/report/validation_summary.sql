WITH staging AS (FROM staged_incidents), facts AS (FROM prior_facts)
SELECT * FROM (${summary_metrics})
