"""Predefined queries over a folder of the tables in `sources.tables`, using the default limits.

Each query is a function of `(spark, folder)` that returns a DataFrame. The `sql` folder holds
equivalent DuckDB SQL that the tests use as a reference implementation: see `definitions`.
"""
