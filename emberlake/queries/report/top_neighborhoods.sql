SELECT * FROM (${neighborhood_stats}) WHERE position <= 10
