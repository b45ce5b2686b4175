WITH raw AS (${raw_extract})
SELECT origin.line_no, column_name, raw_value
FROM (${read_cells}), LATERAL (VALUES
    ('incident_date', incident_date, read_incident_date IS NULL),
    ('alarm_dttm', alarm_dttm, read_alarm_dttm IS NULL),
    ('point', point, read_point IS NULL),
    ('estimated_property_loss', estimated_property_loss, read_estimated_property_loss IS NULL),
    ('acres_burned', acres_burned, read_acres_burned IS NULL),
    ('suppression_units', suppression_units, read_suppression_units IS NULL),
    ('civilian_injuries', civilian_injuries, read_civilian_injuries IS NULL),
    ('firefighter_injuries', firefighter_injuries, read_firefighter_injuries IS NULL),
    ('civilian_fatalities', civilian_fatalities, read_civilian_fatalities IS NULL),
    ('fire_fatalities', fire_fatalities, read_fire_fatalities IS NULL)
) checked(column_name, raw_value, unread)
WHERE unread AND raw_value IS NOT NULL
