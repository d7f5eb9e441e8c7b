"""Batch jobs.

Each job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that write data
also take an ``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.
Each module lists its jobs in ``__all__``. A sibling ``*_sql`` module provides equivalent DuckDB SQL,
and the tests check that both produce the same results.
"""
