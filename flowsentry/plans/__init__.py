"""Batch jobs.

Each job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that
write files also take ``out_dir``, and resume where they stopped if rerun with the same directory.
The ``*_sql`` modules contain equivalent DuckDB queries that the tests use as a reference.
"""
