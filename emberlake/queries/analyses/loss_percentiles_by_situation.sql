SELECT
    prime_situation,
    count(*) AS incidents,
    quantile_cont(property_loss, 0.25) AS p25,
    quantile_cont(property_loss, 0.5) AS p50,
    quantile_cont(property_loss, 0.75) AS p75,
    quantile_cont(property_loss, 0.9) AS p90,
    quantile_cont(property_loss, 0.99) AS p99
FROM staged_incidents
GROUP BY prime_situation
