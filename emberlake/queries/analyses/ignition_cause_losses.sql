WITH kept AS (
    FROM (${cleaned_extract})
    WHERE incident_number IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY incident_number)
)
SELECT
    ignition_cause,
    coalesce(ignition_factor_primary, ignition_factor_secondary) AS ignition_factor,
    count(*) AS incidents,
    sum(property_loss) AS total_loss,
    avg((kept.civilian_injuries > 0 OR kept.firefighter_injuries > 0)::INT) AS injury_rate
FROM kept JOIN (${null_tokens}) USING (line_no)
GROUP BY ALL
