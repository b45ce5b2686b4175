WITH months AS (
    SELECT neighborhood_district, date_trunc('month', incident_datetime)::DATE AS month, count(*) AS incidents
    FROM staged_incidents
    WHERE incident_datetime IS NOT NULL AND neighborhood_district IS NOT NULL
    GROUP BY ALL
)
SELECT
    m.*,
    sum(IF(o.month = m.month - INTERVAL 1 MONTH, o.incidents, 0))::BIGINT AS month_before,
    sum(IF(o.month = m.month - INTERVAL 12 MONTH, o.incidents, 0))::BIGINT AS year_before,
    (m.incidents - year_before) / nullif(year_before, 0) AS yearly_change,
    sum(IF(o.month BETWEEN date_trunc('year', m.month) AND m.month, o.incidents, 0))::BIGINT AS year_to_date
FROM months m JOIN months o USING (neighborhood_district)
GROUP BY m.neighborhood_district, m.month, m.incidents
