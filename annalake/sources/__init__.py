"""Readers for landed event files, input tables and the JSON inside change events."""
