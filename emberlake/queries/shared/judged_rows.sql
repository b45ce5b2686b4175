-- The relation "staging" with the list of columns in which each row breaks a declared limit.
SELECT *, list_filter([
    IF(TRY_CAST(incident_number AS BIGINT)::VARCHAR IS DISTINCT FROM incident_number, 'incident_number', NULL),
    IF(length(call_number) > 20, 'call_number', NULL),
    IF(length(address) > 200, 'address', NULL),
    IF(length(block) > 100, 'block', NULL),
    IF(length(street) > 100, 'street', NULL),
    IF(length(intersection_directions) > 100, 'intersection_directions', NULL),
    IF(length(battalion) > 20, 'battalion', NULL),
    IF(length(station_area) > 20, 'station_area', NULL),
    IF(length(prime_situation) > 200, 'prime_situation', NULL),
    IF(list_max(list_transform(actions_taken, lambda action: length(action))) > 200, 'actions_taken', NULL),
    IF(length(neighborhood_district) > 100, 'neighborhood_district', NULL),
    IF(length(supervisor_district) > 50, 'supervisor_district', NULL),
    IF(length(city) > 50, 'city', NULL),
    IF(length(zip_code) > 10, 'zip_code', NULL),
    IF(latitude IS NOT NULL AND TRY_CAST(latitude::VARCHAR AS DECIMAL(9, 6)) IS NULL, 'latitude', NULL),
    IF(longitude IS NOT NULL AND TRY_CAST(longitude::VARCHAR AS DECIMAL(9, 6)) IS NULL, 'longitude', NULL),
    IF(TRY_CAST(number_units_responding AS INT) IS NULL, 'number_units_responding', NULL),
    IF(length(unit_type) > 100, 'unit_type', NULL),
    IF(TRY_CAST(property_loss::VARCHAR AS DECIMAL(12, 2)) IS NULL, 'property_loss', NULL),
    IF(TRY_CAST(acres_burned::VARCHAR AS DECIMAL(8, 2)) IS NULL, 'acres_burned', NULL),
    IF(TRY_CAST(civilian_injuries AS INT) IS NULL, 'civilian_injuries', NULL),
    IF(TRY_CAST(firefighter_injuries AS INT) IS NULL, 'firefighter_injuries', NULL),
    IF(TRY_CAST(civilian_fatalities AS INT) IS NULL, 'civilian_fatalities', NULL),
    IF(TRY_CAST(firefighter_fatalities AS INT) IS NULL, 'firefighter_fatalities', NULL)
], lambda name: name IS NOT NULL) AS broken
FROM staging
