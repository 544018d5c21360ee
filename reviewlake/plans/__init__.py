"""Batch jobs that write data: staging, lake builds, reloads, upserts and derived tables."""
