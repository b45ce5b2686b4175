WITH measured AS (
    SELECT *, year(incident_datetime)::INT AS year, (epoch_us(arrived_at) - epoch_us(incident_datetime)) / 1e6 AS seconds
    FROM (${timed_calls})
),
levels AS (
    SELECT 'all' AS level, NULL::VARCHAR AS area, year, seconds FROM measured
    UNION ALL SELECT 'battalion', battalion, year, seconds FROM measured
    UNION ALL SELECT 'station_area', station_area, year, seconds FROM measured
    UNION ALL SELECT 'neighborhood_district', neighborhood_district, year, seconds FROM measured
)
SELECT
    level,
    area,
    year,
    count(*) AS incidents,
    count(seconds) AS measured,
    quantile_cont(seconds, 0.5) AS median_seconds,
    quantile_cont(seconds, 0.9) AS p90_seconds,
    avg((seconds <= 300)::INT) AS on_time_share
FROM levels
GROUP BY level, area, year
