-- The star's facts for the relation "fitting". An id is the place of its name among all names.
WITH named AS (SELECT * REPLACE (nullif(address, '') AS address), actions_taken[1] AS action_description FROM fitting),
actions AS (
    SELECT action_description, row_number() OVER (ORDER BY action_description) AS action_taken_id
    FROM (SELECT DISTINCT unnest(actions_taken) AS action_description FROM fitting)
)
SELECT
    TRY_CAST(incident_number AS BIGINT) AS incident_id,
    call_number,
    incident_datetime::DATE AS date_time_key,
    IF(address IS NULL, NULL, dense_rank() OVER (ORDER BY address)) AS location_key,
    IF(battalion IS NULL, NULL, dense_rank() OVER (ORDER BY battalion)) AS battalion_id,
    IF(station_area IS NULL, NULL, dense_rank() OVER (ORDER BY station_area)) AS station_id,
    NULL::BIGINT AS call_type_id,
    IF(prime_situation IS NULL, NULL, dense_rank() OVER (ORDER BY prime_situation)) AS prime_situation_id,
    action_taken_id,
    number_units_responding::INT AS number_units_responding,
    unit_type AS units_detail,
    property_loss::VARCHAR::DECIMAL(12, 2) AS property_loss_amount,
    acres_burned::VARCHAR::DECIMAL(8, 2) AS acres_burned,
    COLUMNS('_(injuries|fatalities)$')::INT,
    address,
    battalion AS battalion_name,
    station_area,
    prime_situation AS description,
    action_description
FROM named LEFT JOIN actions USING (action_description)
