"""Predefined queries over a directory of tables, each a function of ``(spark, data_dir)``.

The tables are described in :mod:`homeward.sources.tables`. Queries that persist data write to a new
directory under ``spark.checkpoint.dir``. A ``*_SQL`` constant next to a query holds the equivalent
DuckDB SQL; the tests compare the two results.
"""
