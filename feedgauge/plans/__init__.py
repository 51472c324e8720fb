"""Predefined analyses of a data directory, each a function ``(spark, data_dir) -> DataFrame``.

A plan binds an operator, job or stream to the tables in the directory. Its dates and groups are optional arguments,
with defaults from ``settings``. Plans that write output use a new scratch directory and return the data they
wrote; to keep those tables, run the job directly with a target.

Each plan module has a companion ``*_sql`` module that computes the same results independently in DuckDB SQL.
"""
