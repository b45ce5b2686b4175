WITH counts AS (
    SELECT incident_datetime::DATE AS day, count(*) AS n FROM staged_incidents WHERE incident_datetime IS NOT NULL GROUP BY ALL
),
days AS (
    SELECT
        day,
        coalesce(n, 0) AS incidents,
        sum(coalesce(n, 0)) OVER (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS four_weeks
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM counts)
    LEFT JOIN counts USING (day)
    QUALIFY row_number() OVER (ORDER BY day) > 28
)
SELECT day, IF(incidents = 0, 'gap', 'surge') AS alert, incidents, four_weeks / 28 AS baseline
FROM days
WHERE four_weeks >= 2 * 28 AND (incidents = 0 OR incidents * 28 > 3 * four_weeks)
