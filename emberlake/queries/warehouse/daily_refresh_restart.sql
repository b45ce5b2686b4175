WITH staging AS MATERIALIZED (${staging_load}), fitting AS MATERIALIZED (${fitting_rows})
SELECT * FROM (${named_facts})
