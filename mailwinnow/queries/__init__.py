"""Predefined dataset queries. Each takes a SparkSession and the directory of input tables.

These queries write job output to scratch storage; use `mailwinnow.jobs` or `mailwinnow.streaming`
for custom directories. The `*_sql` modules provide equivalent DuckDB SQL for the tests.
"""
