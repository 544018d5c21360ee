"""Reports on businesses, visits, reviews and users.

Each module defines DataFrame transformations, then report entry points taking ``(spark, data_dir)``.
"""
