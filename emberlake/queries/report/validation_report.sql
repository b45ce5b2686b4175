SELECT 'Summary' AS report_table, position, metric AS label, value FROM (${validation_summary})
UNION ALL
SELECT 'Nulls', position, column_name, null_count::VARCHAR FROM (${column_profile})
UNION ALL
SELECT IF(dimension = 'battalion', 'Top 5 Battalions', 'Top 5 Districts'), position, category, incidents::VARCHAR
FROM (${top_battalions_and_districts})
UNION ALL
SELECT 'Temporal Analysis', row_number() OVER (ORDER BY month NULLS LAST)::INT, strftime(month, '%Y-%m'), incidents::VARCHAR
FROM (${monthly_trend})
UNION ALL
SELECT 'Geographic Statistics', position, neighborhood_district, incidents::VARCHAR FROM (${neighborhood_stats})
UNION ALL
SELECT 'Severity Levels', position, severity_level, incidents::VARCHAR FROM (${severity_distribution})
