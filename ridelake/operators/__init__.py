"""Reusable DataFrame operators: dedup, checks, sketches and publishing."""
