SELECT *
FROM (
    SELECT incident_number, generate_subscripts(actions_taken, 1)::INT AS position, unnest(actions_taken) AS action_description
    FROM staged_incidents
)
LEFT JOIN prior_actions USING (action_description)
