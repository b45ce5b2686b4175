-- Every archived line with its fields; null if it is empty or its quotes are broken.
WITH marked AS (SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header FROM extract_lines),
texts AS (SELECT *, IF(is_header, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS text FROM marked)
SELECT file_name, line_no, is_header, text, CASE
    WHEN text <> '' AND regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
        regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: IF(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
    )
END AS fields
FROM texts
