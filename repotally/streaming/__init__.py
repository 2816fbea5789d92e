"""Structured Streaming jobs and the state they persist across micro-batches."""
