"""Data quality audits for raw inputs and warehouse tables."""
