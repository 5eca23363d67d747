"""Incremental warehouse loading on PySpark: watermarks, windows, key staging, upserts and audits."""

__version__ = "0.1.0"
