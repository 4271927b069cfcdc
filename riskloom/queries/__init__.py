"""Predefined queries over a data directory, each a function taking `(spark, data_dir)`.

Queries run the library with default settings on the tables in `sources.tables.TABLES`. Any output
is written to a new folder under `spark.checkpoint.dir`; use `plans` or the CLI to choose the output
path. Constants ending in `_SQL` hold equivalent DuckDB queries, which the tests use as independent
reference implementations.
"""
