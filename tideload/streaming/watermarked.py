"""Watermarked streaming transformations for roughly ordered input, usable with any sink.

Their state is bounded by a watermark and they read no tables, so a micro-batch processes only its
own rows. The trade-off is that Spark drops rows that exceed the allowed lateness. If that is
unacceptable, use the jobs in ``staging``, ``parents`` and ``monitoring``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideload.functions.keys import is_valid_key
from tideload.functions.times import OVERLAP, interval_literal, from_micros, to_micros
from tideload.operators.cascade import ForeignKey
from tideload.operators.facts import ChangeFeed
from tideload.operators.readiness import (
    LATEST_FINISH_COLUMNS,
    ReadinessRule,
    flag,
    build_latest_finish_aggregates,
)


def deduplicate_versions(
    versions: DataFrame, feed: ChangeFeed, allowed_lateness: timedelta = OVERLAP
) -> DataFrame:
    """Return the distinct (key, change time) pairs as an append-mode stream."""
    dedup_columns = [feed.key, feed.changed_at]
    watermarked_df = _with_watermark(
        feed.usable(versions).select(*dedup_columns), feed.changed_at, allowed_lateness
    )
    return watermarked_df.dropDuplicatesWithinWatermark(dedup_columns).select(
        *dedup_columns
    )


def compute_readiness_updates(
    completions: DataFrame, rule: ReadinessRule, allowed_lateness: timedelta = OVERLAP
) -> DataFrame:
    """Stream each process's daily flag in update mode, keeping three timestamps per open day."""
    valid_df = completions.filter("waiting_process IS NOT NULL")
    day = from_micros(F.unix_micros("window.start")).cast("date")
    return (
        _with_watermark(valid_df, "finished_at", allowed_lateness)
        .groupBy("waiting_process", F.window("event_time", "1 day"))
        .agg(*build_latest_finish_aggregates(rule, F.col("finished_at")))
        .select(
            "waiting_process",
            day.alias("finish_day"),
            *LATEST_FINISH_COLUMNS,
            flag().alias("flag"),
        )
    )


def join_parents_within_interval(
    children: DataFrame,
    parents: DataFrame,
    foreign_key: ForeignKey,
    inherited_columns: Sequence[str],
    tolerance: timedelta,
    allowed_lateness: timedelta = OVERLAP,
    salt_buckets: int = 8,
) -> DataFrame:
    """Left join each timestamped child to its parent if they changed at most ``tolerance`` apart.

    This interval join is an append-mode stream. A child is emitted once: as soon as both rows have
    arrived, or with ``has_parent`` false when the watermark rules out a match. Each parent is
    replicated ``salt_buckets`` times, so the children of a hot key are spread over that many tasks.
    """
    salt = (
        F.pmod(F.xxhash64(foreign_key.child.key), F.lit(salt_buckets))
        .cast("int")
        .alias("lane")
    )
    left_df = _with_watermark(children, foreign_key.child.changed_at, allowed_lateness)
    left_df = left_df.select(
        foreign_key.child.key, foreign_key.column, "event_time", salt
    )

    valid_parents_df = parents.filter(
        is_valid_key(F.col(foreign_key.parent.key), foreign_key.parent.key_type)
    )
    right_df = _with_watermark(
        valid_parents_df, foreign_key.parent.changed_at, allowed_lateness
    ).select(
        F.col(foreign_key.parent.key).alias("parent_key"),
        *inherited_columns,
        F.col("event_time").alias("parent_time"),
        F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))).alias("parent_lane"),
    )
    child_time = F.col("event_time")
    salt_matches = F.col("lane") == F.col("parent_lane")
    within_tolerance = F.col("parent_time").between(
        child_time - interval_literal(tolerance),
        child_time + interval_literal(tolerance),
    )
    join_condition = (
        (F.col(foreign_key.column) == F.col("parent_key"))
        & salt_matches
        & within_tolerance
    )
    has_parent = F.isnotnull("parent_key").alias("has_parent")
    return left_df.join(right_df, join_condition, "left").select(
        foreign_key.child.key, foreign_key.column, has_parent, *inherited_columns
    )


def _with_watermark(
    df: DataFrame, time_column: str, allowed_lateness: timedelta
) -> DataFrame:
    # Watermarks need a zoned timestamp. Treating local time as UTC keeps every day 24 hours long.
    event_time = F.timestamp_micros(to_micros(F.col(time_column)))
    timestamped_df = df.filter(F.col(time_column).isNotNull()).withColumn(
        "event_time", event_time
    )
    return timestamped_df.withWatermark(
        "event_time", f"{allowed_lateness.total_seconds()} seconds"
    )
