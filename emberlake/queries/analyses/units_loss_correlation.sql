WITH scoped(scope, battalion, units, loss) AS (
    SELECT 'battalion', battalion, number_units_responding, property_loss FROM staged_incidents
    UNION ALL SELECT 'all', NULL, number_units_responding, property_loss FROM staged_incidents
),
ranked AS (
    SELECT
        *,
        (rank() OVER by_units + count(*) OVER by_units) / 2 AS units_rank,
        (rank() OVER by_loss + count(*) OVER by_loss) / 2 AS loss_rank
    FROM scoped
    WINDOW by_units AS (PARTITION BY scope, battalion ORDER BY units), by_loss AS (PARTITION BY scope, battalion ORDER BY loss)
)
SELECT
    scope,
    battalion,
    count(units) AS incidents,
    IF(min(units) < max(units) AND min(loss) < max(loss), corr(units, loss), NULL) AS pearson,
    IF(min(units) < max(units) AND min(loss) < max(loss), corr(units_rank, loss_rank), NULL) AS spearman
FROM (FROM ranked UNION ALL BY NAME SELECT 'all' AS scope)
GROUP BY scope, battalion
