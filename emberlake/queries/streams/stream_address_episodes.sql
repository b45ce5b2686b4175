WITH moments AS (
    SELECT address, incident_datetime AS moment, count(DISTINCT incident_number) AS reports
    FROM (${cleaned_deliveries})
    WHERE incident_number IS NOT NULL AND incident_datetime IS NOT NULL AND address <> ''
    GROUP BY ALL
),
marked AS (SELECT *, moment > lag(moment) OVER (PARTITION BY address ORDER BY moment) + INTERVAL 60 MINUTE AS starts FROM moments),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY address ORDER BY moment) AS episode FROM marked)
SELECT address, min(moment) AS first_at, max(moment) AS last_at, sum(reports)::BIGINT AS reports FROM numbered GROUP BY address, episode
