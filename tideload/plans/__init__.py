"""Predefined loads and reports for the insurance warehouse.

Each plan takes ``(spark, sf_dir)`` and returns a DataFrame. ``sf_dir`` holds the input tables as
``<name>.parquet`` and is never modified; plans that write tables use a new warehouse under
``spark.checkpoint.dir``. Each module has a companion ``_sql`` module with the DuckDB reference
queries that its plans are tested against.
"""
