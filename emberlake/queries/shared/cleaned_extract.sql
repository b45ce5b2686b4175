WITH raw AS (${raw_extract})
FROM (${cleaned_rows})
