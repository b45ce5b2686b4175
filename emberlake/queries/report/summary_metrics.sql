-- The nine headline metrics of the relations "staging" and "facts". Figures are rounded from their shortest text.
WITH figures AS (
    SELECT
        count(*) AS staged,
        (SELECT count(*) FROM facts) AS stored,
        min(incident_datetime)::DATE || ' to ' || max(incident_datetime)::DATE AS span,
        (SELECT count(*) FROM (SELECT 1 FROM staging GROUP BY incident_number HAVING count(*) > 1)) AS repeated,
        avg(number_units_responding) AS units,
        median(property_loss) AS loss,
        count(*) FILTER (civilian_injuries > 0 OR firefighter_injuries > 0) AS injured
    FROM staging
)
SELECT position, metric, coalesce(value, 'N/A') AS value
FROM figures, LATERAL (VALUES
    (1, 'Count staging', staged::VARCHAR),
    (2, 'Count fact', stored::VARCHAR),
    (3, 'Difference (stg - fact)', (staged - stored)::VARCHAR),
    (4, 'Ratio staging/fact', (staged / nullif(stored, 0))::VARCHAR::DECIMAL(38, 2)::VARCHAR),
    (5, 'Date range', span),
    (6, 'Duplicate incident_id count', repeated::VARCHAR),
    (7, 'Average units per incident', units::VARCHAR::DECIMAL(38, 2)::VARCHAR),
    (8, 'Median loss per incident', '$' || loss::VARCHAR::DECIMAL(38, 2)),
    (9, 'Injury rate in incidents', (100 * injured / nullif(staged, 0))::VARCHAR::DECIMAL(38, 1) || '%')
) metrics(position, metric, value)
