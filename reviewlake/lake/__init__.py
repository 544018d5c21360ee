"""Transformations from raw data to the six lake tables, and the catalog used by reports."""
