WITH cells AS (
    SELECT file_name, position::INT AS position, header[position] AS header, coalesce(fields[position], '') AS cell
    FROM (SELECT *, generate_subscripts(header, 1) AS position FROM (${export_data_lines}) WHERE NOT malformed)
),
kinds AS (
    SELECT *, cell IN ('', ${null_token_list}) AS is_missing, list_transform([cell], ${cell_as_number})[1] IS NOT NULL AS is_number
    FROM cells
)
SELECT
    file_name,
    position,
    header,
    CASE
        WHEN bool_and(is_number AND NOT regexp_matches(cell, '[.eE]|[0-9]{19}')) THEN 'bigint'
        WHEN bool_and(is_number OR is_missing) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(*) FILTER (is_missing) AS missing_cells,
    IF(inferred_type = 'string', 0, count(*) FILTER (regexp_matches(cell, '^0[0-9]'))) AS zero_led_cells
FROM kinds
GROUP BY file_name, position, header
