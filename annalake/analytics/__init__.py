"""Analytics over user history: point-in-time snapshots, changes, trends and approximate aggregates."""
