WITH staging AS MATERIALIZED (FROM (${cleaned_deliveries}) WHERE incident_number IS NOT NULL),
fitting AS MATERIALIZED (
    FROM (${fitting_rows})
    QUALIFY row_number() OVER (PARTITION BY incident_number ORDER BY delivered_at DESC, delivery_id DESC) = 1
)
SELECT * EXCLUDE (change) FROM (${merged_facts})
