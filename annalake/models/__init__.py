"""Projections and models trained on the change history."""
