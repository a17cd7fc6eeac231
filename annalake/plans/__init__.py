"""The lake's batch jobs: ingestion, silver and gold builds, table maintenance and the user report."""
