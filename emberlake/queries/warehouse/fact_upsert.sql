WITH fitting AS MATERIALIZED (${fitting_staged})
SELECT * FROM (${merged_facts})
