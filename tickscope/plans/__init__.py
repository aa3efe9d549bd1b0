"""Predefined queries over a data directory, each a function of `(spark, data_dir)`.

The README describes the input tables. Where a query can be expressed in plain SQL, a DuckDB
reference statement follows the function. The SQL is written for clarity rather than speed, and the
tests check the query's output against it.
"""
