"""Structured Streaming jobs: landing the topic, topic aggregations, refresh on arrival."""
