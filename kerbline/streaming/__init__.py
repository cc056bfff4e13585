"""Structured Streaming jobs that update tables incrementally as messages and readings arrive."""
