WITH located AS (${located_rows}),
usual AS (
    SELECT DISTINCT ON (address) address, latitude, longitude, count(*) AS donors
    FROM located
    WHERE address <> ''
    GROUP BY address, latitude, longitude
    ORDER BY donors DESC, latitude, longitude
)
SELECT incident_number, usual.latitude, usual.longitude, coalesce(donors, 0) AS donors
FROM staged_incidents ANTI JOIN located USING (incident_number) LEFT JOIN usual USING (address)
