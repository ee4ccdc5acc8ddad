"""Predefined queries over a folder of the platform's tables, each a function of ``(spark, data_dir)``.

Queries that write files use a new folder under ``spark.checkpoint.dir``; call the underlying job to choose the
output path. The ``*_sql`` modules provide independent DuckDB SQL reference implementations for the tests.
"""
