"""Privacy jobs that keep PII out of stored and shared data."""
