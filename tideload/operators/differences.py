"""Checksum-based reconciliation of a table and its copy, without shuffling full rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_mismatched_keys(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return each key whose rows differ between the inputs, with its source count as ``_rows``.

    Rows are compared as multisets, by row count and the sum of their 64-bit hashes, so column
    types must match on both sides. Null is treated as a regular key. Each task shuffles one
    small row per key, regardless of row width or key skew.
    """
    columns = [F.col(f"`{name}`") for name in source.columns]
    # xxhash64 skips nulls, so include null flags to detect a value moving to another column.
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(28,0)")

    def select_signed_hashes(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            key, F.lit(sign).alias("_sign"), (row_hash * sign).alias("_digest")
        )

    grouped = (
        select_signed_hashes(source, 1)
        .union(select_signed_hashes(target, -1))
        .groupBy(key)
    )
    is_mismatch = F.expr("sum(_sign) <> 0 OR sum(_digest) <> 0 AS _differs")
    comparison = grouped.agg(F.expr("count_if(_sign > 0) AS _rows"), is_mismatch)
    return comparison.filter("_differs").drop("_differs")
