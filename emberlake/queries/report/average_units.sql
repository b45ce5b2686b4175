SELECT avg_units FROM (${response_metrics})
