"""Structured Streaming jobs that update tables incrementally as files arrive.

Rows can arrive months late, so no job uses a watermark or drops late data. Each job stores its
checkpoint inside its table's folder and can be stopped and restarted at any point.
"""
