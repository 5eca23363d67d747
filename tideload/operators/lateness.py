"""Detect changes committed after their window was extracted, and size the overlap they need."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideload.functions.times import (
    MICROS_PER_DAY,
    EPOCH,
    MICROSECOND,
    OVERLAP,
    TimeWindow,
    interval_literal,
    from_micros,
    seconds_between,
    to_micros,
)
from tideload.operators.facts import ChangeFeed
from tideload.operators.joins import lookup_join, store
from tideload.operators.ordered import (
    WindowFrame,
    RunningAggregate,
    lookup_as_of,
    with_running_aggregates,
)

# Accuracy for percentile_approx. The relative rank error is at most 1 / LAG_ACCURACY.
LAG_ACCURACY = 2000

# Cell width starts at one microsecond and grows by a factor of 2^5 per grid level. This gives
# at most 13 levels, and at most 33 segments per window.
GRID_BITS = 5


def is_late(feed: ChangeFeed, overlap: timedelta = OVERLAP) -> Column:
    """Return a predicate for versions whose commit lag exceeds ``overlap``."""
    return F.col(feed.committed_at) > F.col(feed.changed_at) + interval_literal(overlap)


def commit_lag_by_hour(
    versions: DataFrame, feed: ChangeFeed, overlap: timedelta = OVERLAP
) -> DataFrame:
    """Return late commit counts and approximate lag percentiles, in seconds, by hour of day."""
    lag = seconds_between(F.col(feed.changed_at), F.col(feed.committed_at))
    return (
        versions.filter(F.col(feed.changed_at).isNotNull())
        .groupBy(F.hour(feed.changed_at).alias("change_hour"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_late(feed, overlap)).alias("over_overlap"),
            F.percentile_approx(lag, [0.5, 0.95, 0.99], LAG_ACCURACY).alias("lags"),
        )
        .selectExpr(
            "* EXCEPT (lags)", "lags[0] AS p50", "lags[1] AS p95", "lags[2] AS p99"
        )
    )


def overlap_sizing(
    versions: DataFrame,
    feed: ChangeFeed,
    run_time: time,
    overlap_minutes: Sequence[int],
) -> DataFrame:
    """Count, per overlap, the versions daily runs at ``run_time`` miss, read once or read twice."""
    if not all(0 <= minutes <= 24 * 60 for minutes in overlap_minutes):
        raise ValueError("an overlap must be between zero and the day between two runs")
    changed_at, committed_at = (
        to_micros(F.col(name)) for name in (feed.changed_at, feed.committed_at)
    )
    run_offset = (datetime.combine(EPOCH, run_time) - EPOCH) // MICROSECOND
    visible_at = F.greatest(changed_at + 1, committed_at)
    # Age of the change at the first run that can see it. The lookback is a day plus the overlap, so
    # that run reads it if age <= lookback, and the next run reads it again if age <= overlap.
    age = (
        visible_at + F.pmod(run_offset - visible_at, F.lit(MICROS_PER_DAY)) - changed_at
    )

    def build_counts_sql(minutes: int) -> str:
        overlap = timedelta(minutes=minutes) // MICROSECOND
        return (
            f"struct({minutes} AS overlap_minutes, "
            f"count_if(age > {MICROS_PER_DAY + overlap}) AS missed, "
            f"count_if(age > {overlap} AND age <= {MICROS_PER_DAY + overlap}) AS read_once, "
            f"count_if(age <= {overlap}) AS read_twice)"
        )

    return (
        versions.filter(F.col(feed.changed_at).isNotNull())
        .select(feed.version, age.alias("age"))
        .distinct()
        .selectExpr(
            f"array({', '.join(map(build_counts_sql, overlap_minutes))}) AS tallies"
        )
        .selectExpr("inline(tallies)")
    )


def find_missed_changes(
    versions: DataFrame, feed: ChangeFeed, extractions: DataFrame
) -> DataFrame:
    """Return versions that fall within an extraction window but were committed too late to be read.

    ``extractions`` are audit rows. A version is ``healed`` if a later change to its key was read.
    """
    output_columns = [feed.version, feed.key, feed.changed_at, feed.committed_at]
    intervals = store(
        last_read_intervals(extractions), first=F.min("start"), last=F.max("start")
    )
    time_range = TimeWindow(intervals.metrics["first"], intervals.metrics["last"])
    in_range = (
        feed.usable(versions)
        .filter(time_range.contains(feed.changed_at))
        .select(*output_columns)
    )
    with_last_read = lookup_as_of(in_range, feed.changed_at, intervals)

    was_read = F.col(feed.committed_at) <= F.col("last_read")
    latest_extracted = (
        with_last_read.filter(was_read)
        .groupBy(feed.key)
        .agg(F.max(feed.changed_at).alias("seen"))
    )
    is_superseded = (F.col("seen") > F.col(feed.changed_at)).eqNullSafe(True)
    missed = lookup_join(
        with_last_read.filter(~was_read), store(latest_extracted), [feed.key]
    )
    return missed.select(*output_columns, is_superseded.alias("healed")).distinct()


def last_read_intervals(extractions: DataFrame) -> DataFrame:
    """Return when each change-time interval was last read, as a step function ``(start, last_read)``.

    ``last_read`` is null outside all windows. Windows may nest and overlap arbitrarily, so this
    avoids a range join to the timestamps they cover. Instead, each window is split along a grid
    whose cells are no wider than the window. Every segment then touches the start or end of its
    cell, so two running maxima per cell give the latest read covering each window boundary.
    """
    coarsest_grid = f"int((length(bin(high - low)) - 1) div {GRID_BITS}) * {GRID_BITS}"
    windows = (
        extractions.filter("extract_from < extract_to")
        .groupBy(
            to_micros(F.col("extract_from")).alias("low"),
            to_micros(F.col("extract_to")).alias("high"),
        )
        .agg(F.max("run_timestamp").alias("read_at"))
        .withColumn("grid", F.expr(coarsest_grid))
    )
    windows = store(
        windows, grids=F.concat_ws(", ", F.collect_set(F.col("grid").cast("string")))
    )

    reaches_cell_end = "high >= shiftleft(cell + 1, grid)"
    segments = windows.rows.selectExpr(
        "*",
        "explode(sequence(shiftright(low, grid), shiftright(high - 1, grid))) AS cell",
    ).selectExpr(
        "grid",
        f"if({reaches_cell_end}, greatest(low, shiftleft(cell, grid)), high) AS at",
        f"if({reaches_cell_end}, read_at, NULL) AS from_here",
        f"if({reaches_cell_end}, NULL, read_at) AS up_to_here",
    )
    boundaries = windows.rows.selectExpr("explode(array(low, high)) AS at").selectExpr(
        f"explode(array({windows.metrics['grids'] or 0})) AS grid",
        "at",
        "true AS is_bound",
    )
    endpoints = (
        segments.unionByName(boundaries, allowMissingColumns=True)
        .groupBy("grid", F.expr("shiftright(at, grid) AS cell"), "at")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("from_here", "up_to_here", "is_bound")
            )
        )
    )
    coverage = with_running_aggregates(
        store(endpoints),
        ["grid", "cell"],
        ["at"],
        begun=RunningAggregate("max", F.col("from_here"), WindowFrame.THROUGH),
        unended=RunningAggregate("max", F.col("up_to_here"), WindowFrame.AFTER),
    )
    return (
        coverage.filter("is_bound")
        .groupBy(from_micros(F.col("at")).alias("start"))
        .agg(F.max(F.greatest("begun", "unended")).alias("last_read"))
    )
