"""Predefined queries over the retail tables.

Each query takes a SparkSession and the data directory, and returns a DataFrame. Where a query can
be expressed in plain SQL, the matching ``*_sql`` module holds a DuckDB reference query, and the
tests compare the two results.
"""
