"""Prepare a text corpus for language-model training: filter, deduplicate, redact, mix and pack.

Each module provides one DataFrame operator and a report function taking ``(spark, data_dir)`` that
applies it to a directory of corpus tables. Nothing else in the library depends on this package.
"""
