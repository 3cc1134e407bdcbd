"""Predefined queries over a library's exported tables.

Each query takes a SparkSession and the directory containing `<table>.parquet`, and returns a DataFrame. Queries that
write tables use the given `warehouse`, or a scratch warehouse by default. The `sql` directory holds reference DuckDB
SQL for every query with a single correct result.
"""
