"""Structured Streaming jobs that incrementally update warehouse tables between full loads."""
