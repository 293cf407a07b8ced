"""Predefined queries over a directory of Parquet tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a write job use a new workspace in the shared directory, so the input directory is never modified.
Each module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL; the tests compare their results.
"""
