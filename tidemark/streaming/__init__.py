"""Structured Streaming jobs, sources and idempotent sinks."""
