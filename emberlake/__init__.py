"""Load, validate and analyse fire-incident records with Apache Spark."""

__version__ = "0.1.0"
