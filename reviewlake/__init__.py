"""A PySpark data lake for local-business reviews: ingestion, validation, reports and models."""

__version__ = "0.1.0"
