SELECT
    address,
    count(*) AS incidents,
    min(incident_datetime) AS first_at,
    max(incident_datetime) AS last_at,
    sum(property_loss) AS total_loss,
    count(*) FILTER (gap <= 2592000) AS quick_returns,
    median(gap) AS median_gap_seconds
FROM (
    SELECT *, (epoch_us(incident_datetime) - lag(epoch_us(incident_datetime)) OVER visits) / 1e6 AS gap
    FROM staged_incidents
    WHERE incident_datetime IS NOT NULL AND address <> ''
    WINDOW visits AS (PARTITION BY address ORDER BY incident_datetime)
)
GROUP BY address
HAVING count(*) > 1
