"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Queries that write data use a fresh scratch warehouse and never modify their inputs.
The ``*_sql`` modules contain equivalent DuckDB SQL queries that the tests use as a reference.
"""
