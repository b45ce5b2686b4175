WITH deliveries AS (
    SELECT *, struct_pack(*COLUMNS(* EXCLUDE (delivered_at, delivery_id))) AS content
    FROM (${cleaned_deliveries})
    WHERE incident_number IS NOT NULL
),
starts AS (
    FROM deliveries
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY incident_number ORDER BY delivered_at, delivery_id)
)
SELECT
    incident_number,
    (row_number() OVER versions)::INT AS version,
    delivery_id,
    delivered_at AS valid_from,
    lead(delivered_at) OVER versions AS valid_to,
    * EXCLUDE (incident_number, delivery_id, delivered_at, content)
FROM starts
WINDOW versions AS (PARTITION BY incident_number ORDER BY delivered_at, delivery_id)
