"""Readers and writers for downloads, the raw zone, Parquet extracts and stored tables."""
