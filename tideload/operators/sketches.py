"""Approximate column statistics from sketches, in a single scan without shuffling input rows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType, TimestampNTZType

from tideload.functions.times import (
    TimeWindow,
    interval_literal,
    from_micros,
    timestamp_literal,
    to_micros,
    count_whole_units,
)
from tideload.operators.changes import changed_rows
from tideload.operators.profile import DEFAULT_NUM_BUCKETS
from tideload.sources.tables import Source

# HyperLogLog with 2^14 registers: a standard error of 0.8%.
DISTINCT_SKETCH_LG_K = 14
# KLL: normalized rank error below 0.04% at 99% confidence.
QUANTILE_SKETCH_SIZE = 8192

NUM_MERGE_TASKS = 256


def approx_profile(rows: DataFrame) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count, one row per column."""
    columns = dict(enumerate(rows.columns))
    sketches_df = _aggregate_sketches(
        rows.selectExpr(*(f"{hash_sql(name)} AS h{i}" for i, name in columns.items())),
        {"num_rows": ("count(*)", "sum")}
        | {f"filled_{i}": (f"count(h{i})", "sum") for i in columns}
        | {
            f"seen_{i}": (distinct_sketch_sql(f"h{i}"), "hll_union_agg")
            for i in columns
        },
    )
    stats_sql = ", ".join(
        f"struct('{name}' AS column_name, zeroifnull(num_rows) AS num_rows, "
        f"zeroifnull(num_rows - filled_{i}) AS num_nulls, "
        f"least(hll_sketch_estimate(seen_{i}), zeroifnull(filled_{i})) AS approx_distinct)"
        for i, name in columns.items()
    )
    return sketches_df.selectExpr(f"inline(array({stats_sql}))")


def approx_height_histogram(
    rows: DataFrame, columns: Sequence[str], num_buckets: int = DEFAULT_NUM_BUCKETS
) -> DataFrame:
    """Estimate each column's equi-height histogram upper bounds, one row per bucket.

    Values are sketched as exact integers rather than doubles, so every endpoint occurs in the
    data. The last endpoint is the exact maximum.
    """
    column_types = {name: rows.schema[name].dataType for name in columns}
    encoded_df = rows.select(
        *(
            to_sortable_long(F.col(name), column_types[name]).alias(f"v{i}")
            for i, name in enumerate(columns)
        )
    )
    aggregates = {}
    for i in range(len(columns)):
        aggregates[f"top_{i}"] = (f"max(v{i})", "max")
        aggregates[f"ranks_{i}"] = (
            f"kll_sketch_agg_bigint(v{i}, {QUANTILE_SKETCH_SIZE})",
            "kll_merge_agg_bigint",
        )
    probabilities_sql = ", ".join(
        f"{bucket / num_buckets!r}D" for bucket in range(1, num_buckets + 1)
    )
    bound_exprs = (
        f"if(top_{i} IS NULL, NULL, kll_sketch_get_quantile_bigint(ranks_{i}, array({probabilities_sql}))) "
        f"AS bounds_{i}"
        for i in range(len(columns))
    )

    def build_endpoint(i: int, name: str) -> Column:
        bound = F.expr(
            f"if(bucket_no = {num_buckets}, top_{i}, bounds_{i}[bucket_no - 1])"
        )
        return from_sortable_long(bound, column_types[name]).alias(name)

    return (
        _aggregate_sketches(encoded_df, aggregates)
        .selectExpr("*", *bound_exprs)
        .selectExpr("*", f"explode(sequence(1, {num_buckets})) AS bucket_no")
        .select(
            "bucket_no", *(build_endpoint(i, name) for i, name in enumerate(columns))
        )
    )


def approx_frequent_values(
    rows: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find the values that make up at least ``min_support`` of a column's non-null rows.

    Values below half that threshold are never returned. Top-k counts are computed per task group
    and then summed; the combined error from estimation and top-k truncation stays below a quarter
    of ``min_support``.
    """
    max_items_tracked = math.ceil(30 / min_support)
    top_k_sql = ", ".join(
        f"struct('{name}' AS column_name, count(`{name}`) AS filled, "
        f"CAST(approx_top_k(`{name}`, {max_items_tracked // 2}, {max_items_tracked}) "
        f"FILTER (WHERE `{name}` IS NOT NULL) "
        "AS ARRAY<STRUCT<key_value: STRING, times: BIGINT>>) AS frequent)"
        for name in columns
    )
    # Append the column's non-null count to the top-k list as a sentinel entry with a null key.
    count_entry_sql = "struct(CAST(NULL AS STRING) AS key_value, filled AS times)"
    total_rows_sql = (
        "max(if(key_value IS NULL, approx_rows, 0)) OVER (PARTITION BY column_name)"
    )
    return (
        _group_for_partial_merge(rows)
        .agg(F.expr(f"array({top_k_sql}) AS lists"))
        .selectExpr("inline(lists)")
        .selectExpr("column_name", f"inline(array_append(frequent, {count_entry_sql}))")
        .groupBy("column_name", "key_value")
        .agg(F.sum("times").alias("approx_rows"))
        .withColumn("total_rows", F.expr(total_rows_sql))
        .filter(
            f"key_value IS NOT NULL AND approx_rows >= {0.75 * min_support}D * total_rows"
        )
    )


def approx_keys_per_chunk(
    rows: DataFrame,
    source: Source,
    start: datetime,
    end: datetime,
    chunk_days: Sequence[int],
) -> DataFrame:
    """Return row and approximate distinct key counts per non-empty chunk, for each chunk size.

    Daily sketches are built once and then merged for each chunk size.
    """
    day_offset = count_whole_units(
        F.col(source.changed_at) - timestamp_literal(start),
        interval_literal(timedelta(days=1)),
    )
    key_sketch = F.expr(distinct_sketch_sql(hash_sql(source.key)))
    daily_sketches_df = (
        changed_rows(rows, source, TimeWindow(start, end))
        .filter(F.col(source.key).isNotNull())
        .groupBy(day_offset.cast("int").alias("day"))
        .agg(F.count("*").alias("row_count"), key_sketch.alias("seen"))
    )
    chunk_start = F.date_add(
        F.lit(start.date()), F.expr("int(day div chunk_days) * chunk_days")
    )
    estimate_sql = "least(hll_sketch_estimate(hll_union_agg(seen)), sum(row_count))"
    return (
        daily_sketches_df.withColumn("chunk_days", F.explode(F.lit(list(chunk_days))))
        .groupBy("chunk_days", chunk_start.alias("chunk_start"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.expr(f"{estimate_sql} AS approx_keys"),
        )
    )


def _group_for_partial_merge(rows: DataFrame) -> GroupedData:
    """Group partitions for a partial merge, so no single task merges all of a large scan's sketches."""
    return rows.groupBy(F.pmod(F.spark_partition_id(), F.lit(NUM_MERGE_TASKS)))


def _aggregate_sketches(
    rows: DataFrame, aggregates: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Aggregate to a single row in two stages.

    ``aggregates`` maps each output column to its partial aggregate SQL and merge function.
    """
    partial_df = _group_for_partial_merge(rows).agg(
        *(F.expr(f"{sql} AS {name}") for name, (sql, _) in aggregates.items())
    )
    merge_exprs = (
        f"{merge_fn}({name}) AS {name}" for name, (_, merge_fn) in aggregates.items()
    )
    return partial_df.selectExpr(*merge_exprs)


def hash_sql(column: str) -> str:
    """Return SQL that hashes a column, preserving nulls.

    Hashing lets a sketch accept any data type and count empty strings, which it would otherwise skip.
    """
    return f"if(`{column}` IS NULL, NULL, xxhash64(`{column}`))"


def distinct_sketch_sql(hash_expr: str) -> str:
    """Return SQL that builds a HyperLogLog sketch of a column hashed with :func:`hash_sql`."""
    return f"hll_sketch_agg({hash_expr}, {DISTINCT_SKETCH_LG_K})"


def to_sortable_long(value: Column, data_type: DataType) -> Column:
    """Encode a timestamp, decimal or integer as an order-preserving bigint for a quantile sketch."""
    if isinstance(data_type, TimestampNTZType):
        return to_micros(value)
    if isinstance(data_type, DecimalType) and data_type.precision <= 18:
        return (value * 10**data_type.scale).cast("bigint")
    if isinstance(data_type, IntegralType):
        return value.cast("bigint")
    raise TypeError(f"cannot sketch a {data_type.simpleString()} column exactly")


def from_sortable_long(value: Column, data_type: DataType) -> Column:
    """Decode a bigint produced by :func:`to_sortable_long` back to ``data_type``."""
    if isinstance(data_type, TimestampNTZType):
        return from_micros(value)
    if isinstance(data_type, DecimalType):
        return (value.cast("decimal(19,0)") * F.expr(f"1E-{data_type.scale}BD")).cast(
            data_type
        )
    return value.cast(data_type)
