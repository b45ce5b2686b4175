WITH taken AS (
    SELECT *, count(*) OVER (PARTITION BY action) AS uses
    FROM (SELECT DISTINCT incident_number, unnest(actions_taken) AS action FROM staged_incidents)
)
SELECT
    a.action,
    b.action AS other_action,
    count(*) AS together,
    together / (SELECT count(*) FROM staged_incidents) AS support,
    together / a.uses AS confidence,
    confidence / (b.uses / (SELECT count(*) FROM staged_incidents)) AS lift
FROM taken a JOIN taken b ON a.incident_number = b.incident_number AND a.action <> b.action
GROUP BY a.action, b.action, a.uses, b.uses
