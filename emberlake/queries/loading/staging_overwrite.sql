SELECT * FROM staged_incidents
