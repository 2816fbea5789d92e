"""Predefined queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

A query runs one job or analysis on a dataset directory (see :mod:`repotally.sources.datasets`). It
never modifies that directory: output tables are written to a new workspace on shared storage.

Where a result can be expressed exactly in SQL, the ``<QUERY>_SQL`` constant next to the query holds
the DuckDB reference SQL. It expects views named after the five tables and a UTC time zone.
"""
