"""Data quality checks for the landing zone, CDC events and the history derived from them."""
