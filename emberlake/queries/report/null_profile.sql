SELECT * EXCLUDE (distinct_count) FROM (${column_profile})
