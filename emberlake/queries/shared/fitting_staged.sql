WITH staging AS (FROM staged_incidents)
FROM (${fitting_rows})
