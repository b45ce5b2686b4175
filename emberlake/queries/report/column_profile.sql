WITH counted AS (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0" FROM staged_incidents)
SELECT
    position,
    column_name,
    counts[1] - counts[2] AS null_count,
    coalesce(100 * null_count / nullif(counts[1], 0), 0)::VARCHAR::DECIMAL(5, 2) || '%' AS null_pct,
    counts[3] AS distinct_count
FROM (UNPIVOT counted ON COLUMNS(*) INTO NAME column_name VALUE counts)
JOIN (${staged_columns}) USING (column_name)
