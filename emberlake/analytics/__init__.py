"""Read-only analyses of the staging table and the star schema."""
