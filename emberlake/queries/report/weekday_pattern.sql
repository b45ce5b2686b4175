SELECT row_number() OVER (ORDER BY count(*) DESC, day_of_week NULLS LAST)::INT AS position, day_of_week, count(*) AS incidents
FROM (${date_parts})
GROUP BY day_of_week
