SELECT
    neighborhood_district,
    year(incident_datetime)::INT AS year,
    row_number() OVER (PARTITION BY neighborhood_district, year ORDER BY property_loss DESC, incident_number)::INT AS position,
    incident_number,
    property_loss,
    property_loss / sum(property_loss) OVER (PARTITION BY neighborhood_district, year) AS loss_share
FROM staged_incidents
WHERE property_loss > 0 AND incident_datetime IS NOT NULL AND neighborhood_district IS NOT NULL
QUALIFY position <= 3
