SELECT *, staging - fact AS difference, staging / nullif(fact, 0) AS ratio
FROM (SELECT (SELECT count(*) FROM staged_incidents) AS staging, (SELECT count(*) FROM prior_facts) AS fact)
