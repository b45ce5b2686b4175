WITH staging AS (FROM staged_incidents)
SELECT
    column_name,
    CASE
        WHEN column_type = 'BIGINT' OR column_name = 'incident_number' THEN 'integer'
        WHEN column_type = 'DOUBLE' THEN 'decimal'
        ELSE 'length'
    END AS rule,
    count(broken_column) AS row_count
FROM (DESCRIBE staged_incidents)
LEFT JOIN (SELECT unnest(broken) AS broken_column FROM (${judged_rows})) ON broken_column = column_name
WHERE column_name <> 'incident_datetime'
GROUP BY ALL
