"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Queries only select tables and dates, and delegate processing to the operators, models, plans and
streaming jobs. Queries that write data use a new warehouse in the cluster's shared directory.

Each ``*_sql`` module reimplements the matching query module in plain DuckDB SQL as a reference for the tests.
"""
