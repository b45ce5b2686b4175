WITH RECURSIVE links(source, target) AS MATERIALIZED (
    SELECT a.incident_number, b.incident_number FROM staged_incidents a JOIN staged_incidents b USING (call_number)
    UNION
    SELECT a.incident_number, b.incident_number
    FROM staged_incidents a JOIN staged_incidents b USING (address)
    WHERE address <> '' AND abs(epoch_us(a.incident_datetime) - epoch_us(b.incident_datetime)) <= 600000000
),
reached(incident_number, member) AS (
    SELECT incident_number, incident_number FROM staged_incidents
    UNION
    SELECT incident_number, target FROM reached JOIN links ON source = member
)
SELECT incident_number, min(member) AS group_number, count(*) AS group_size FROM reached GROUP BY incident_number
