"""Predefined queries over a directory that contains the standard tables as ``<name>.parquet``.

Each query takes ``(spark, tables)`` and returns a DataFrame. Queries that run a job write to a scratch directory
and return the output read back from it. Each module has a companion ``_sql`` module with equivalent DuckDB SQL,
which the tests use as a reference.
"""
