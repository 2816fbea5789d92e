"""Publish, ingest and report on code-repository metadata with Spark."""

__version__ = "0.1.0"
