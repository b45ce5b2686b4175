WITH staging AS MATERIALIZED (${staging_load}), fitting AS MATERIALIZED (${fitting_rows})
SELECT 'stg_incident' AS table_name, count(*) AS row_count FROM staging
UNION ALL SELECT 'quarantine', count(*) FROM staging ANTI JOIN fitting USING (incident_number)
UNION ALL SELECT 'fact_incident', count(*) FROM fitting
UNION ALL SELECT 'dim_date_time', count(DISTINCT incident_datetime::DATE) FROM fitting
UNION ALL SELECT 'dim_battalion', count(DISTINCT battalion) FROM fitting
UNION ALL SELECT 'dim_station_area', count(DISTINCT station_area) FROM fitting
UNION ALL SELECT 'dim_prime_situation', count(DISTINCT prime_situation) FROM fitting
UNION ALL SELECT 'dim_location', count(DISTINCT nullif(address, '')) FROM fitting
UNION ALL SELECT 'dim_action_taken', count(DISTINCT action) FROM (SELECT unnest(actions_taken) AS action FROM fitting)
UNION ALL SELECT 'dim_call_type', 0
