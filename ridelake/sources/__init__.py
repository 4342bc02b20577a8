"""Readers: stored tables, the raw lake, the ride topic and the headed CSV file."""
