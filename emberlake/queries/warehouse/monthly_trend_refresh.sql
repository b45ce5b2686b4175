WITH merged AS MATERIALIZED (${staging_upsert}),
earlier AS (
    SELECT date_trunc('month', s.incident_datetime)::TIMESTAMP AS month, count(*) AS incidents, bool_or(change <> 'kept') AS touched
    FROM staged_incidents s JOIN merged USING (incident_number)
    GROUP BY ALL
),
later AS (
    SELECT
        date_trunc('month', incident_datetime)::TIMESTAMP AS month,
        count(*) AS incidents,
        sum(property_loss) AS total_loss,
        avg(number_units_responding) AS avg_units,
        bool_or(change <> 'kept') AS touched
    FROM merged
    GROUP BY ALL
)
SELECT
    coalesce(earlier.month, later.month) AS month,
    coalesce(earlier.incidents, 0) AS incidents_before,
    coalesce(later.incidents, 0) AS incidents,
    coalesce(total_loss, 0) AS total_loss,
    avg_units,
    (earlier.touched OR later.touched) IS TRUE AS touched
FROM earlier FULL JOIN later ON earlier.month IS NOT DISTINCT FROM later.month
