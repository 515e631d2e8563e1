"""Incremental scoring and monitoring with Structured Streaming."""
