SELECT row_number() OVER ()::INT AS position, column_name FROM (DESCRIBE staged_incidents)
