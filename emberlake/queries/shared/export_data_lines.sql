-- The non-empty lines below the headers, each with its header's names.
WITH lines AS (${split_lines}),
headers AS (SELECT file_name, coalesce(fields, []) AS header FROM lines WHERE is_header)
SELECT file_name, line_no, header, fields, fields IS NULL OR len(fields) > len(header) AS malformed
FROM lines JOIN headers USING (file_name)
WHERE NOT is_header AND text <> ''
