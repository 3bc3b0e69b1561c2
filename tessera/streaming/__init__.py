"""Structured Streaming jobs whose sinks are idempotent and restartable."""
