WITH further AS MATERIALIZED (
    SELECT
        line_no,
        [fields[list_position(header, name)] FOR name IN ['Incident Date', 'Alarm DtTm']] AS time_cells,
        list_transform(time_cells, ${cell_as_time}) AS standard,
        list_transform(time_cells, lambda cell: CASE
            WHEN regexp_matches(cell, '(^|/)0000') THEN NULL
            WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d \d\d:\d\d') THEN try_strptime(cell, '%Y-%m-%d %H:%M')
            WHEN regexp_full_match(cell, '\d\d?/\d\d?/\d{4}') THEN try_strptime(cell, '%d/%m/%Y')
        END) AS added,
        list_transform(
            [fields[list_position(header, name)]
                FOR name IN ['Call Type', 'Ignition Cause', 'Ignition Factor Primary', 'Ignition Factor Secondary']],
            lambda cell: IF(cell IN ('', ${null_token_list}), NULL, cell)
        ) AS details
    FROM (${export_data_lines})
),
staging AS MATERIALIZED (
    SELECT
        cleaned.* REPLACE (
            IF('Alarm DtTm' IN header AND coalesce(standard[2], added[2]) IS NULL, NULL, coalesce(standard[1], added[1]))
                AS incident_datetime
        ),
        IF(length(details[1]) <= 100, details[1], NULL) AS call_type,
        details
    FROM (${cleaned_exports}) cleaned JOIN further USING (line_no)
    WHERE incident_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY incident_number ORDER BY file_name, line_no) = 1
),
fitting AS MATERIALIZED (${fitting_rows})
SELECT
    facts.* REPLACE (IF(call_type IS NULL, NULL, dense_rank() OVER (ORDER BY call_type)) AS call_type_id),
    call_type,
    details[2] AS ignition_cause,
    details[3] AS ignition_factor_primary,
    details[4] AS ignition_factor_secondary
FROM (${named_facts}) facts JOIN fitting ON incident_id::VARCHAR = incident_number
