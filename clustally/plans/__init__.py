"""Predefined queries over a directory of tables.

Each is a function ``(spark, data_dir) -> DataFrame`` that binds an operator or job to its tables
and parameters. Queries that write tables, models or checkpoints also take a ``folder``, which
defaults to a new directory under ``spark.checkpoint.dir``. Pass a previous run's folder to resume.

The ``*_sql`` modules contain equivalent DuckDB SQL, used as a reference in tests.
"""
