"""Session settings, shared scratch space and concurrent job submission."""
