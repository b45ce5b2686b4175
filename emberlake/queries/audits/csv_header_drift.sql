WITH headers AS (SELECT file_name, fields FROM (${split_lines}) WHERE is_header),
found AS (
    SELECT file_name, header, min(place)::INT AS position
    FROM (SELECT file_name, unnest(fields) AS header, generate_subscripts(fields, 1) AS place FROM headers)
    GROUP BY ALL
),
expected AS (
    -- The headers that the load reads.
    SELECT file_name, true AS is_expected, unnest([
        'Incident Number', 'Address', 'Incident Date', 'Alarm DtTm', 'Call Number', 'Battalion', 'Station Area',
        'Primary Situation', 'Action Taken Primary', 'Action Taken Secondary', 'Action Taken Other', 'City', 'zipcode',
        'point', 'Estimated Property Loss', 'Acres Burned', 'Civilian Injuries', 'Firefighter Injuries',
        'Civilian Fatalities', 'Fire Fatalities', 'Suppression Units', 'First Unit On Scene', 'neighborhood_district',
        'Supervisor District'
    ]) AS header
    FROM headers
)
SELECT file_name, header, IF(is_expected, 'absent', 'extra') AS status, position
FROM found FULL JOIN expected USING (file_name, header)
WHERE is_expected IS NULL OR position IS NULL
