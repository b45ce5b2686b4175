WITH pairs AS (
    SELECT
        coalesce(s.incident_number, f.incident_id::VARCHAR) AS incident_number,
        CASE WHEN f.incident_id IS NULL THEN 'only_staging' WHEN s.incident_number IS NULL THEN 'only_fact' ELSE 'differs' END AS status,
        list_filter([
            IF(s.incident_datetime::DATE IS DISTINCT FROM f.date_time_key, 'date', NULL),
            IF(nullif(s.address, '') IS DISTINCT FROM l.address, 'address', NULL),
            IF(s.battalion IS DISTINCT FROM b.battalion_name, 'battalion', NULL),
            IF(s.number_units_responding IS DISTINCT FROM f.number_units_responding, 'units', NULL),
            IF(TRY_CAST(s.property_loss::VARCHAR AS DECIMAL(12, 2)) = f.property_loss_amount, NULL, 'loss')
        ], lambda label: label IS NOT NULL) AS labels
    FROM prior_facts f
    LEFT JOIN prior_locations l USING (location_key)
    LEFT JOIN prior_battalions b USING (battalion_id)
    FULL JOIN staged_incidents s ON s.incident_number = f.incident_id::VARCHAR
)
SELECT incident_number, status, IF(status = 'differs', labels, []) AS differences FROM pairs WHERE len(labels) > 0
