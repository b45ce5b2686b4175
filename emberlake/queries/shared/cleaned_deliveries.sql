WITH raw AS (${raw_deliveries})
FROM (${cleaned_rows})
