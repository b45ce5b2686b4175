SELECT
    address,
    attribute,
    count(*) AS distinct_values,
    first(recorded ORDER BY n DESC, recorded) AS usual_value,
    max(n) AS usual_rows,
    (sum(n) - max(n))::BIGINT AS other_rows
FROM (
    SELECT address, attribute, recorded, count(*) AS n
    FROM staged_incidents UNPIVOT (recorded FOR attribute IN (neighborhood_district, supervisor_district, city, zip_code))
    WHERE address <> ''
    GROUP BY ALL
)
GROUP BY address, attribute
HAVING count(*) > 1
