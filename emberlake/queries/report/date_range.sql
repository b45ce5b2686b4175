SELECT min(incident_datetime)::DATE AS date_min, max(incident_datetime)::DATE AS date_max FROM staged_incidents
