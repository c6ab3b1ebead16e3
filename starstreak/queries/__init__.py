"""Predefined queries over the observatory's tables.

Each query takes a SparkSession and the tables folder, and returns a DataFrame. Queries that write
tables also accept an `output` folder, which defaults to a new folder on shared storage. The `sql`
folder contains equivalent DuckDB SQL for many queries, which the tests use as a reference.
"""
