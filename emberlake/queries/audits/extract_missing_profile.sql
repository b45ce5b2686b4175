WITH cells AS (FROM incident_extract UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no)))))
SELECT
    column_name,
    count(line_no) FILTER (coalesce(cell, '') = '') AS empty_cells,
    count(*) FILTER (cell IN (${null_token_list})) AS token_cells,
    count(*) FILTER (regexp_full_match(cell, '[[:space:]\x{85}\p{Z}]+')) AS blank_cells,
    count(DISTINCT cell) FILTER (cell NOT IN ('', ${null_token_list})) AS distinct_values
FROM (SELECT column_name FROM (DESCRIBE incident_extract) WHERE column_name <> 'line_no')
LEFT JOIN cells USING (column_name)
GROUP BY column_name
