"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

The directory contains one ``<name>.parquet`` per table. Queries that persist results write to a
new subdirectory of the session's shared directory. Each module has a companion ``<module>_sql``
that reimplements its queries in DuckDB SQL as an independent check.
"""
