"""Batch jobs and reports over stored tables.

Each is a function that takes DataFrames (and output paths), with a ``(spark, data_dir)`` wrapper
that runs it on a data directory. A ``.sql`` file named after the wrapper holds the equivalent
DuckDB query, and the tests compare the two results.
"""
