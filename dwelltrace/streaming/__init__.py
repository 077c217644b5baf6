"""Structured Streaming jobs that update tables incrementally as messages and events arrive."""
