SELECT hour, count(*) AS incidents FROM (${date_parts}) GROUP BY hour
