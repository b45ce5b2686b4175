SELECT *, NULL::DATE AS call_date, NULL::VARCHAR AS call_time, NULL::VARCHAR AS call_type FROM staged_incidents
