-- The stored facts with the rows of "fitting" merged in, under the ids of the stored dimensions.
WITH updates AS (
    SELECT
        f.* EXCLUDE (address, battalion_name, station_area, description, action_description) REPLACE (
            l.location_key AS location_key,
            b.battalion_id AS battalion_id,
            s.station_id AS station_id,
            stored.call_type_id AS call_type_id,
            p.prime_situation_id AS prime_situation_id,
            a.action_taken_id AS action_taken_id
        ),
        IF(stored.incident_id IS NULL, 'inserted', 'updated') AS change
    FROM (${named_facts}) f
    LEFT JOIN prior_facts stored ON stored.incident_id = f.incident_id
    LEFT JOIN prior_locations l ON l.address = f.address
    LEFT JOIN prior_battalions b ON b.battalion_name = f.battalion_name
    LEFT JOIN prior_stations s ON s.station_area = f.station_area
    LEFT JOIN prior_situations p ON p.description = f.description
    LEFT JOIN prior_actions a ON a.action_description = f.action_description
)
FROM updates
UNION ALL
SELECT *, 'kept' FROM prior_facts ANTI JOIN updates USING (incident_id)
