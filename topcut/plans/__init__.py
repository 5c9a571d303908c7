"""Batch jobs, organised by subject area.

Most jobs consist of a DataFrame transformation and a ``(spark, source_dir)`` entry point
that runs it on a source directory. Each subject's ``sql`` module defines equivalent
reference queries, which the tests run in DuckDB.
"""
