WITH raw AS (${raw_extract})
SELECT origin.line_no, * EXCLUDE (origin) FROM (${missing_as_null})
