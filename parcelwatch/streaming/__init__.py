"""Structured Streaming versions of the roll-up, the deduplication and the alerts."""
