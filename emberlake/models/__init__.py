"""Models trained on staged incidents: injury risk, loss, situation classification, demand and anomaly detection."""
