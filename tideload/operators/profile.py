"""Data profiling: exact column statistics and histograms."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideload.functions.keys import format_value
from tideload.operators.joins import store
from tideload.operators.ordered import (
    WindowFrame,
    RunningAggregate,
    with_running_aggregates,
)

# Default maximum number of buckets per histogram.
DEFAULT_NUM_BUCKETS = 254


def get_histogram_type(
    num_distinct: Column, num_buckets: int = DEFAULT_NUM_BUCKETS
) -> Column:
    return (
        F.when(num_distinct == 0, "NONE")
        .when(num_distinct <= num_buckets, "FREQUENCY")
        .otherwise("HEIGHT BALANCED")
    )


def value_counts(rows: DataFrame, column: str) -> DataFrame:
    """Return each distinct ``value``, including null, with its ``count`` and ``column_name``."""
    counts_df = rows.groupBy(F.col(f"`{column}`").alias("value")).count()
    return counts_df.withColumn("column_name", F.lit(column))


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return one row per column with its null count, distinct count, density and histogram type.

    Each column is counted in its own single-column scan. Together these read the table once and
    shuffle far less than one aggregate with many distinct counts, which pads every value to the
    full row width.
    """
    stats_dfs = (
        value_counts(rows, name).select(
            F.lit(name).alias("column_name"),
            F.expr(f"{position} AS id"),
            F.expr(f"'{data_type}' AS data_type"),
            F.expr("zeroifnull(sum(count)) AS num_rows"),
            F.expr("zeroifnull(sum(count) FILTER (WHERE value IS NULL)) AS num_nulls"),
            F.expr("count(value) AS num_distinct"),
        )
        for position, (name, data_type) in enumerate(rows.dtypes, start=1)
    )
    return (
        reduce(DataFrame.union, stats_dfs)
        .withColumn("density", F.expr("try_divide(1, num_distinct)"))
        .withColumn("histogram", get_histogram_type(F.col("num_distinct")))
    )


def compute_column_histograms(
    rows: DataFrame, columns: Sequence[str], num_buckets: int = DEFAULT_NUM_BUCKETS
) -> DataFrame:
    """Compute exact histograms: one bucket per value up to ``num_buckets``, else equi-height.

    Values are counted first, so a skewed value becomes a single row. A running sum of the counts
    then gives each value's rank range, which determines the buckets that end at that value.
    """
    dtypes = dict(rows.select(*columns).dtypes)
    # All columns share one sort, with one value column per data type to avoid casts.
    value_cols = {
        data_type: f"value_{i}"
        for i, data_type in enumerate(dict.fromkeys(dtypes.values()))
    }
    count_dfs = (
        value_counts(rows, name)
        .filter("value IS NOT NULL")
        .withColumnRenamed("value", value_cols[data_type])
        for name, data_type in dtypes.items()
    )
    all_counts_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs
    )
    ranked_df = with_running_aggregates(
        store(all_counts_df),
        ["column_name"],
        list(value_cols.values()),
        rows_up_to=RunningAggregate("sum", F.col("count"), WindowFrame.THROUGH),
        num_rows=RunningAggregate("sum", F.col("count"), WindowFrame.WHOLE),
        value_no=RunningAggregate("sum", F.lit(1), WindowFrame.THROUGH),
        num_distinct=RunningAggregate("sum", F.lit(1), WindowFrame.WHOLE),
    )
    is_low_cardinality = f"num_distinct <= {num_buckets}"
    first_bucket = f"if({is_low_cardinality}, value_no, (rows_up_to - count) * {num_buckets} div num_rows + 1)"
    last_bucket = (
        f"if({is_low_cardinality}, value_no, rows_up_to * {num_buckets} div num_rows)"
    )
    endpoint = F.coalesce(
        *(
            format_value(F.col(name), data_type)
            for data_type, name in value_cols.items()
        )
    )
    return ranked_df.filter(f"{first_bucket} <= {last_bucket}").select(
        "column_name",
        F.expr(
            f"explode(sequence(int({first_bucket}), int({last_bucket}))) AS bucket_no"
        ),
        get_histogram_type(F.col("num_distinct"), num_buckets).alias("histogram"),
        endpoint.alias("endpoint"),
        "rows_up_to",
    )
