-- Every row of "raw" as a staging row, followed by the fields of its origin.
SELECT
    read_incident_number AS incident_number,
    read_call_number AS call_number,
    read_incident_date::DATE + date_trunc('second', read_alarm_dttm)::TIME AS incident_datetime,
    coalesce(address, '') AS address,
    IF(regexp_full_match(address, '[0-9]+ [^/]*'), split_part(address, ' ', 1), '') AS block,
    IF(regexp_full_match(address, '[0-9]+ [^/]*'), substr(address, strpos(address, ' ') + 1), coalesce(address, '')) AS street,
    IF(contains(address, '/'), 'INTERSEC', NULL) AS intersection_directions,
    battalion,
    station_area,
    primary_situation AS prime_situation,
    list_filter(
        [action_taken_primary, action_taken_secondary, action_taken_other],
        lambda action: regexp_matches(action, '[^[:space:]\x{85}\p{Z}]')
    ) AS actions_taken,
    neighborhood_district,
    supervisor_district,
    city,
    zipcode AS zip_code,
    coalesce(read_point[2], 0) AS latitude,
    coalesce(read_point[1], 0) AS longitude,
    coalesce(TRY_CAST(trunc(read_suppression_units) AS BIGINT), 0) AS number_units_responding,
    first_unit_on_scene AS unit_type,
    coalesce(read_estimated_property_loss, 0) AS property_loss,
    coalesce(read_acres_burned, 0) AS acres_burned,
    coalesce(TRY_CAST(trunc(read_civilian_injuries) AS BIGINT), 0) AS civilian_injuries,
    coalesce(TRY_CAST(trunc(read_firefighter_injuries) AS BIGINT), 0) AS firefighter_injuries,
    coalesce(TRY_CAST(trunc(read_civilian_fatalities) AS BIGINT), 0) AS civilian_fatalities,
    coalesce(TRY_CAST(trunc(read_fire_fatalities) AS BIGINT), 0) AS firefighter_fatalities,
    origin.*
FROM (${read_cells})
