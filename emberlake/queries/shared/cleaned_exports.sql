-- Every well-formed data line as a staging row, with the fallbacks for the columns that its file lacks.
WITH raw AS MATERIALIZED (
    SELECT
        {'file_name': file_name, 'line_no': line_no, 'header': header} AS origin,
        fields[list_position(header, 'Incident Number')] AS incident_number,
        fields[list_position(header, 'Address')] AS address,
        fields[list_position(header, 'Incident Date')] AS incident_date,
        fields[list_position(header, 'Alarm DtTm')] AS alarm_dttm,
        fields[list_position(header, 'Call Number')] AS call_number,
        fields[list_position(header, 'Battalion')] AS battalion,
        fields[list_position(header, 'Station Area')] AS station_area,
        fields[list_position(header, 'Primary Situation')] AS primary_situation,
        fields[list_position(header, 'Action Taken Primary')] AS action_taken_primary,
        fields[list_position(header, 'Action Taken Secondary')] AS action_taken_secondary,
        fields[list_position(header, 'Action Taken Other')] AS action_taken_other,
        fields[list_position(header, 'City')] AS city,
        fields[list_position(header, 'zipcode')] AS zipcode,
        fields[list_position(header, 'point')] AS point,
        fields[list_position(header, 'Estimated Property Loss')] AS estimated_property_loss,
        fields[list_position(header, 'Acres Burned')] AS acres_burned,
        fields[list_position(header, 'Civilian Injuries')] AS civilian_injuries,
        fields[list_position(header, 'Firefighter Injuries')] AS firefighter_injuries,
        fields[list_position(header, 'Civilian Fatalities')] AS civilian_fatalities,
        fields[list_position(header, 'Fire Fatalities')] AS fire_fatalities,
        fields[list_position(header, 'Suppression Units')] AS suppression_units,
        fields[list_position(header, 'First Unit On Scene')] AS first_unit_on_scene,
        fields[list_position(header, 'neighborhood_district')] AS neighborhood_district,
        fields[list_position(header, 'Supervisor District')] AS supervisor_district,
        fields[list_position(header, 'latitude')] AS own_latitude,
        fields[list_position(header, 'longitude')] AS own_longitude,
        fields[list_position(header, 'block')] AS own_block
    FROM (${export_data_lines})
    WHERE NOT malformed
),
fallbacks AS (
    SELECT
        origin.line_no,
        read_incident_date,
        own_block,
        list_transform([own_latitude, own_longitude], ${cell_as_number}) AS own_point,
        IF(list_has_all(origin.header, ['latitude', 'longitude']), 0, NULL) AS no_coordinate
    FROM (${read_cells})
)
SELECT cleaned.* REPLACE (
    IF('Alarm DtTm' IN header, incident_datetime, read_incident_date) AS incident_datetime,
    IF('Address' IN header, address, NULL) AS address,
    IF('Address' IN header, block, own_block) AS block,
    IF('Address' IN header, street, NULL) AS street,
    IF('point' IN header, latitude, coalesce(own_point[1], no_coordinate)) AS latitude,
    IF('point' IN header, longitude, coalesce(own_point[2], no_coordinate)) AS longitude
)
FROM (${cleaned_rows}) cleaned JOIN fallbacks USING (line_no)
