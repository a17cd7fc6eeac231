"""Output storage: atomically published Parquet folders and scratch space."""
