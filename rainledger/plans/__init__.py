"""Predefined queries over a directory of exported tables, each a function of ``(spark, data_dir)``.

The directory contains one Parquet file or directory per input table, named ``<table>.parquet``, and
is treated as read-only. Queries that run a job create a new store in the shared working directory.

Each module has a companion ``<module>_sql`` with the equivalent queries in DuckDB SQL.
"""
