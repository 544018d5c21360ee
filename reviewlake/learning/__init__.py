"""Models trained on lake data using Spark MLlib or DataFrame joins and aggregations."""

# Forecasting models train on records before this date and score the remaining records.
DEFAULT_CUTOFF = "2019-01-01"

SEED = 7
