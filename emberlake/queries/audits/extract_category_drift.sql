WITH both_sides AS (
    SELECT is_new, address, battalion, station_area, prime_situation, neighborhood_district, supervisor_district, city, zip_code
    FROM (SELECT *, true AS is_new FROM (${staging_load}) UNION ALL SELECT *, false FROM staged_incidents)
),
shares AS (
    SELECT
        column_name,
        count(*) FILTER (is_new) AS new_rows,
        count(*) FILTER (NOT is_new) AS stored_rows,
        new_rows / nullif(sum(new_rows) OVER (PARTITION BY column_name), 0) AS new_share,
        stored_rows / nullif(sum(stored_rows) OVER (PARTITION BY column_name), 0) AS stored_share
    FROM both_sides UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (is_new))))
    GROUP BY column_name, cell
)
SELECT
    column_name,
    count(*) FILTER (stored_rows = 0) AS new_values,
    count(*) FILTER (new_rows = 0) AS lost_values,
    sum(abs(new_share - stored_share)) / 2 AS distance
FROM unnest([
    'address', 'battalion', 'station_area', 'prime_situation', 'neighborhood_district', 'supervisor_district', 'city', 'zip_code'
]) compared(column_name)
LEFT JOIN shares USING (column_name)
GROUP BY column_name
