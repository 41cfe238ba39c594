"""Batch jobs. Each takes a SparkSession and an input directory, and returns its result.

Jobs with an ``output_dir`` parameter also publish tables there and return them as read back.
Each job module has a companion ``_sql`` module with equivalent DuckDB queries, which the tests
use as reference implementations.
"""
