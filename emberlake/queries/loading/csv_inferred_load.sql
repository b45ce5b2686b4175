WITH records AS (
    SELECT file_name, fields, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS record_no
    FROM (${export_data_lines}) WHERE NOT malformed
),
cells AS (SELECT file_name, record_no, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS cell FROM records)
SELECT
    file_name,
    record_no,
    position,
    header,
    IF(inferred_type = 'bigint', TRY_CAST(cell AS BIGINT), NULL) AS bigint_value,
    IF(inferred_type = 'double', TRY_CAST(cell AS DOUBLE), NULL) AS double_value,
    IF(inferred_type = 'string', cell, NULL) AS string_value
FROM cells JOIN (${csv_inferred_types}) USING (file_name, position)
WHERE cell NOT IN ('', ${null_token_list})
