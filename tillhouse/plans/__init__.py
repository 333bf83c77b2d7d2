"""Batch jobs, grouped by subject area.

Each job is a function that takes ``(spark, source, ...)`` and returns a DataFrame, where ``source`` is its
input directory. A ``.sql`` file next to a job contains the equivalent DuckDB query, which the tests use to
validate the job's output.
"""
