SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY name) AS id, name FROM (${code_names})
