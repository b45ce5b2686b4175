SELECT median_loss FROM (${response_metrics})
