SELECT
    CASE grouping(year, quarter, battalion_name) WHEN 0 THEN 'battalion' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total' END AS level,
    year,
    quarter,
    battalion_name,
    count(*) AS incidents,
    sum(coalesce(property_loss_amount, 0))::DECIMAL(22, 2) AS total_loss,
    sum(coalesce(civilian_injuries::BIGINT, 0) + coalesce(firefighter_injuries, 0))::BIGINT AS injuries,
    sum(coalesce(civilian_fatalities::BIGINT, 0) + coalesce(firefighter_fatalities, 0))::BIGINT AS fatalities
FROM (SELECT *, year(date_time_key)::INT AS year, quarter(date_time_key)::INT AS quarter FROM prior_facts)
LEFT JOIN prior_battalions USING (battalion_id)
GROUP BY ROLLUP (year, quarter, battalion_name)
HAVING count(*) > 0
