-- The rows of "staging" that keep every declared limit.
SELECT * EXCLUDE (broken) FROM (${judged_rows}) WHERE len(broken) = 0
