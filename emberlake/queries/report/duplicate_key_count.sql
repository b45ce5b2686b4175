SELECT count(*) AS duplicate_keys
FROM (SELECT 1 FROM (${cleaned_extract}) GROUP BY incident_number HAVING count(incident_number) > 1)
