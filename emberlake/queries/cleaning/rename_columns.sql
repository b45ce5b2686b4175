SELECT * RENAME (
    primary_situation AS prime_situation,
    zipcode AS zip_code,
    estimated_property_loss AS property_loss,
    fire_fatalities AS firefighter_fatalities,
    suppression_units AS number_units_responding,
    first_unit_on_scene AS unit_type
)
FROM incident_extract
