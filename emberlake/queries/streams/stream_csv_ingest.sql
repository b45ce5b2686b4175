SELECT
    file_name,
    IF(accepted, 'loaded', 'rejected') AS status,
    count(*) AS data_lines,
    count(*) FILTER (accepted AND malformed) AS malformed_lines,
    count(*) FILTER (accepted AND NOT malformed AND incident_number IS NULL) AS keyless_lines,
    count(incident_number) AS loaded_rows,
    coalesce(sum(property_loss) FILTER (incident_number IS NOT NULL), 0) AS total_loss
FROM (SELECT file_name, line_no, malformed, 'Incident Number' IN header AS accepted FROM (${export_data_lines}))
LEFT JOIN (${cleaned_exports}) USING (file_name, line_no)
GROUP BY file_name, accepted
