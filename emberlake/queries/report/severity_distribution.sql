SELECT
    row_number() OVER (ORDER BY count(*) DESC, severity_level)::INT AS position,
    severity_level,
    count(*) AS incidents,
    (100 * count(*) / sum(count(*)) OVER ())::VARCHAR::DECIMAL(4, 1)::DOUBLE AS pct
FROM (${severity_level})
GROUP BY severity_level
