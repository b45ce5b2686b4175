SELECT injury_rate FROM (${response_metrics})
