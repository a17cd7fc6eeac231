"""A change-data-capture lake on Spark: raw events, user histories and reports."""
