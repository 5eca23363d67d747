"""Column statistics that can be persisted and merged without rescanning the data.

A *sketch row* describes one column within one ``scope``, such as a partition. It holds exact
counts, a HyperLogLog sketch of distinct values and, for histogram columns, a KLL quantile sketch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tideload.operators.profile import DEFAULT_NUM_BUCKETS
from tideload.operators.sketches import (
    NUM_MERGE_TASKS,
    QUANTILE_SKETCH_SIZE,
    distinct_sketch_sql,
    from_sortable_long,
    hash_sql,
    to_sortable_long,
)

SKETCH_COLUMNS = {
    "scope": "string",
    "column_name": "string",
    "num_rows": "bigint",
    "num_nulls": "bigint",
    "seen": "binary",
    "ranks": "binary",
    "top": "bigint",
}


def build_column_sketches(
    df: DataFrame, scope: Column, histogram_columns: Sequence[str] = ()
) -> DataFrame:
    """Build partial sketch rows for every column and scope in a single scan.

    Pass the result to :func:`merge_sketches`. Each task group produces its own sketch rows, so
    very large scopes are merged in two stages. Input rows are not shuffled.
    """

    def build_stats_struct(name: str) -> Column:
        quantile_sketch = F.lit(None).cast("binary")
        max_value = F.lit(None).cast("bigint")
        if name in histogram_columns:
            value = to_sortable_long(F.col(name), df.schema[name].dataType)
            quantile_sketch = F.call_function(
                "kll_sketch_agg_bigint", value, F.lit(QUANTILE_SKETCH_SIZE)
            )
            max_value = F.max(value)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("num_rows"),
            F.count_if(F.isnull(name)).alias("num_nulls"),
            F.expr(distinct_sketch_sql(hash_sql(name))).alias("seen"),
            quantile_sketch.alias("ranks"),
            max_value.alias("top"),
        )

    task_group = F.pmod(F.spark_partition_id(), F.lit(NUM_MERGE_TASKS))
    by_scope = df.groupBy(scope.alias("scope"), task_group)
    sketches_df = by_scope.agg(
        F.array(*map(build_stats_struct, df.columns)).alias("columns")
    )
    return sketches_df.select("scope", F.inline("columns"))


def merge_sketches(sketches_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge sketch rows into one per scope and column, appending any ``extra_aggs``.

    Repeated merging does not widen the sketches' error bounds.
    """
    return sketches_df.groupBy("scope", "column_name").agg(
        F.sum("num_rows").alias("num_rows"),
        F.sum("num_nulls").alias("num_nulls"),
        F.hll_union_agg("seen").alias("seen"),
        F.expr(f"kll_merge_agg_bigint(ranks, {QUANTILE_SKETCH_SIZE}) AS ranks"),
        F.max("top").alias("top"),
        *extra_aggs,
    )


def approx_distinct() -> Column:
    """Estimate a sketch row's number of distinct non-null values, with a standard error of 0.8%."""
    return F.expr("least(hll_sketch_estimate(seen), num_rows - num_nulls)")


def endpoints(data_type: DataType, num_buckets: int = DEFAULT_NUM_BUCKETS) -> Column:
    """Return the upper bounds of a sketch row's equi-height histogram buckets.

    The result is null if the row has no quantile sketch or no non-null values. Every bound occurs
    in the data, and the last is the maximum. Normalized rank error is below 0.04% at 99% confidence.
    """
    probabilities_sql = ", ".join(
        f"{bucket / num_buckets!r}D" for bucket in range(1, num_buckets)
    )
    bounds = F.expr(
        f"array_append(kll_sketch_get_quantile_bigint(ranks, array({probabilities_sql})), top)"
    )
    return F.when(
        F.isnotnull("top"),
        F.transform(bounds, lambda bound: from_sortable_long(bound, data_type)),
    )
