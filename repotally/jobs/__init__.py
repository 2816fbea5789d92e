"""Batch jobs that read and write tables: publishing, loading, reporting and maintenance."""
