"""Data quality checks for raw inputs and stored tables."""
