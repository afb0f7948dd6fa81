"""Predefined queries over a folder of song tables. Each is ``query(spark, data_dir) -> DataFrame``.

Queries that write data also take a ``folder``, which defaults to a new directory under the
session's ``spark.checkpoint.dir``. The ``*_sql`` modules provide DuckDB SQL reference
implementations of the exact queries, and the tests compare the two results.
"""
