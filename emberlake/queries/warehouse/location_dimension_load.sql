WITH fitting AS MATERIALIZED (${fitting_staged}),
firsts AS (
    FROM fitting WHERE address <> '' QUALIFY row_number() OVER (PARTITION BY address ORDER BY incident_number::BIGINT) = 1
)
SELECT
    row_number() OVER (ORDER BY address) AS location_key,
    address,
    block,
    street,
    intersection_directions AS intersection_dirs,
    neighborhood_district AS neighborhood,
    supervisor_district,
    city,
    zip_code,
    latitude::VARCHAR::DECIMAL(9, 6) AS latitude,
    longitude::VARCHAR::DECIMAL(9, 6) AS longitude
FROM firsts
