"""Operators for the control table, which tracks each process's watermark, mode and active run.

Every operator handles all processes at once and reports failures in the ``error`` column, so one
process never blocks the others. ``chunk_days`` selects the mode: 0 loads up to now (DELTA), a
positive number loads that many days (BACKFILL), and -1 loads manually staged keys (SEEDED).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideload import errors
from tideload.functions.times import (
    MICROSECOND,
    OVERLAP,
    TimeWindow,
    interval_literal,
    timestamp_literal,
    count_whole_units,
)
from tideload.operators.changes import changed_rows
from tideload.operators.joins import store
from tideload.operators.merge import upsert
from tideload.operators.ordered import (
    WindowFrame,
    RunningAggregate,
    with_running_aggregates,
)
from tideload.sources.schemas import COMPLETED, CONTROL, IN_PROGRESS
from tideload.sources.tables import Source

DELTA_CHUNK = 0
SEEDED_CHUNK = -1

# Watermark increment for a seeded run, which extracts nothing.
SEEDED_STEP = timedelta(seconds=1)

# Default watermark for a process that has none yet.
COLD_START = datetime(1900, 1, 1)

# Cap the chunk size to avoid interval overflow. This many days already spans every valid date.
MAX_CHUNK_DAYS = 4_000_000


def run_mode() -> Column:
    return F.expr(
        f"CASE chunk_days WHEN {SEEDED_CHUNK} THEN 'SEEDED' WHEN {DELTA_CHUNK} THEN 'DELTA' "
        "ELSE 'BACKFILL' END"
    )


def chunk_upper_bound(now: datetime) -> Column:
    """Return the next extraction's upper bound: the earlier of ``now`` and the next chunk's end."""
    chunk_end = F.when(
        F.col("chunk_days") != DELTA_CHUNK, _watermark() + _chunk_interval()
    )
    return F.least(chunk_end, timestamp_literal(now))


def run_upper_bound(now: datetime) -> Column:
    """Return the next run's upper bound, for any run mode."""
    seeded_end = _watermark() + interval_literal(SEEDED_STEP)
    return F.when(F.col("chunk_days") == SEEDED_CHUNK, seeded_end).otherwise(
        chunk_upper_bound(now)
    )


def update_with_audit_columns(
    control: DataFrame, condition: Column, now: datetime, user: str, **values: Column
) -> DataFrame:
    """Set ``values`` on matching rows. The audit columns are always set to ``now`` and ``user``."""
    values |= {"updated_at": timestamp_literal(now), "updated_by": F.lit(user)}
    return control.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def read_watermarks(processes: DataFrame, control: DataFrame) -> DataFrame:
    """Return each process's strict watermark, and a lenient one that is ``COLD_START`` if missing."""
    watermarks = control.groupBy("process_name").agg(
        F.count("*").alias("copies"), F.min("last_success_run").alias("mark")
    )
    row_count = F.col("copies")
    watermark = F.when(row_count == 1, F.col("mark"))
    error = F.when(row_count.isNull(), errors.MISSING_WATERMARK)
    return (
        _distinct_process_names(processes)
        .join(watermarks, "process_name", "left")
        .select(
            "process_name",
            watermark.when(row_count.isNull(), timestamp_literal(COLD_START)).alias(
                "lenient_mark"
            ),
            watermark.alias("strict_mark"),
            error.when(row_count > 1, errors.DUPLICATE_WATERMARK).alias("strict_error"),
        )
    )


def open_runs(
    control: DataFrame,
    now: datetime,
    user: str,
    condition: Column | bool = True,
    check_clock: bool = True,
) -> DataFrame:
    """Open a run per process with a fixed upper bound, adding ``run_mode``, ``resumed``, ``error``.

    If ``check_clock`` is set, an upper bound at or before the watermark is rejected with
    CLOCK_BEHIND. Control table columns are updated only on rows that match ``condition``.
    """
    upper_bound = run_upper_bound(now)
    validated = control.withColumns(
        {
            "run_mode": run_mode(),
            "resumed": F.col("process_status") != COMPLETED,
            "error": F.when(
                (upper_bound <= _watermark()) & check_clock, errors.CLOCK_BEHIND
            ),
        }
    )
    should_open = F.col("error").isNull() & condition
    return update_with_audit_columns(
        validated,
        should_open,
        now,
        user,
        target_run=upper_bound,
        process_status=F.lit(IN_PROGRESS),
    )


def close_runs(
    control: DataFrame, now: datetime, user: str, condition: Column | bool = True
) -> DataFrame:
    """Advance each active run's watermark to its upper bound. Other processes get INVALID_CLOSE."""
    can_close = _is_in_progress() & F.col("target_run").isNotNull()
    return update_with_audit_columns(
        control.withColumn("error", F.when(~can_close, errors.INVALID_CLOSE)),
        can_close & condition,
        now,
        user,
        last_success_run=F.col("target_run"),
        process_status=F.lit(COMPLETED),
    )


def active_windows(
    processes: DataFrame, control: DataFrame, overlap: timedelta = OVERLAP
) -> DataFrame:
    """Return the fixed extraction window of each process's active run, or NO_ACTIVE_RUN."""
    windows = control.filter(_is_in_progress()).select(
        "process_name",
        (_watermark() - interval_literal(overlap)).alias("extract_from"),
        F.col("target_run").alias("extract_to"),
        (F.col("chunk_days") == SEEDED_CHUNK).alias("seeded"),
    )
    joined = _distinct_process_names(processes).join(windows, "process_name", "left")
    return joined.withColumn(
        "error", F.when(F.col("seeded").isNull(), errors.NO_ACTIVE_RUN)
    )


def active_run_counts(control: DataFrame) -> DataFrame:
    """Count the in-progress runs of each process."""
    return control.groupBy("process_name").agg(
        F.count_if(_is_in_progress()).alias("active_runs")
    )


def plan_windows(
    control: DataFrame, now: datetime, overlap: timedelta = OVERLAP
) -> DataFrame:
    """Return the extraction windows that each process needs to catch up to ``now``."""
    clock_behind = run_upper_bound(now) <= _watermark()
    is_backfill = (F.col("chunk_days") > 0) & ~clock_behind
    remaining = timestamp_literal(now) - _watermark() - interval_literal(MICROSECOND)
    num_windows = (
        F.when(is_backfill, count_whole_units(remaining, _chunk_interval()) + 1)
        .otherwise(1)
        .cast("int")
    )
    windows = control.withColumn(
        "window_no", F.explode(F.sequence(F.lit(1), num_windows))
    )
    planned_runs = windows.withColumn(
        "last_success_run", _watermark() + _chunk_interval() * (F.col("window_no") - 1)
    )
    return planned_runs.select(
        "process_name",
        "window_no",
        run_mode().alias("run_mode"),
        F.when(~clock_behind, _watermark() - interval_literal(overlap)).alias(
            "extract_from"
        ),
        F.when(~clock_behind, run_upper_bound(now)).alias("extract_to"),
        F.when(clock_behind, errors.CLOCK_BEHIND).alias("error"),
    )


def pending_rows(
    control: DataFrame,
    source_df: DataFrame,
    source: Source,
    now: datetime,
    overlap: timedelta = OVERLAP,
) -> DataFrame:
    """Count the source rows in each process's next window and in its backlog up to ``now``.

    Window bounds and change timestamps are sorted together. A single running sum then gives the
    number of changes after each bound, which avoids a range join between rows and processes.
    """
    will_extract = (F.col("chunk_days") >= 0) & (_watermark() < timestamp_literal(now))
    lower = F.when(will_extract, _watermark() - interval_literal(overlap)).otherwise(
        timestamp_literal(now)
    )
    upper = F.when(will_extract, chunk_upper_bound(now)).otherwise(
        timestamp_literal(now)
    )
    bounds = control.select(
        "process_name",
        F.posexplode(F.array(lower, upper)).alias("is_upper", "at"),
        F.lit(0).alias("count"),
        F.xxhash64("process_name").alias("spread"),
    )
    scan_window = TimeWindow(control.select(F.min(lower)).first()[0], now)
    changes = changed_rows(source_df, source, scan_window).select(
        F.col(source.changed_at).alias("at"),
        F.lit(1).alias("count"),
        F.xxhash64(source.key).alias("spread"),
    )
    if not source.unique_key:
        changes = store(changes.groupBy("at").count()).rows
    # A bound has count 0, so it sorts before changes with the same timestamp. The hashes are
    # only a salt that lets a skewed timestamp be split across blocks.
    running_counts = with_running_aggregates(
        bounds.unionByName(changes, allowMissingColumns=True),
        keys=[],
        order=["at", "count", "spread"],
        following=RunningAggregate("sum", F.col("count"), WindowFrame.AFTER),
    )
    return (
        running_counts.filter("process_name IS NOT NULL")
        .groupBy("process_name")
        .agg(
            F.expr("sum(if(is_upper = 1, -following, following)) AS next_rows"),
            F.expr("sum(if(is_upper = 1, 0, following)) AS backlog_rows"),
        )
    )


def upsert_watermarks(
    control: DataFrame, watermarks: DataFrame, now: datetime, user: str
) -> DataFrame:
    """Upsert ``last_success_run`` by ``process_name``, inserting rows for missing processes."""
    update_cols = ("last_success_run", "updated_at", "updated_by")
    on_match = {name: f"new.{name}" for name in update_cols}
    merged = upsert(
        control, new_processes(watermarks, now, user), ["process_name"], on_match
    )
    return merged.drop("action")


def new_processes(watermarks: DataFrame, now: datetime, user: str) -> DataFrame:
    """Build control rows from process names and watermarks, in delta mode with no active run."""
    defaults = {
        "target_run": timestamp_literal(None),
        "chunk_days": F.lit(DELTA_CHUNK),
        "process_status": F.lit(COMPLETED),
        "updated_at": timestamp_literal(now),
        "updated_by": F.lit(user),
    }
    return CONTROL.conform(watermarks.withColumns(defaults))


def register_processes(
    control: DataFrame,
    processes: DataFrame,
    watermark: datetime,
    now: datetime,
    user: str,
) -> DataFrame:
    """Add a control row starting at ``watermark`` for each unregistered ``process_name``."""
    missing = _distinct_process_names(processes).join(
        control, "process_name", "left_anti"
    )
    watermarks = missing.withColumn("last_success_run", timestamp_literal(watermark))
    return control.unionByName(new_processes(watermarks, now, user))


def abandon_runs(
    control: DataFrame, timeout: timedelta, now: datetime, user: str
) -> DataFrame:
    """End the runs opened more than ``timeout`` ago, without advancing their watermarks."""
    is_stale = _is_in_progress() & (
        F.col("updated_at") < timestamp_literal(now - timeout)
    )
    return update_with_audit_columns(
        control,
        is_stale,
        now,
        user,
        process_status=F.lit(COMPLETED),
        target_run=timestamp_literal(None),
    )


def end_seeding(control: DataFrame, now: datetime, user: str) -> DataFrame:
    """Switch the seeded processes that have no unfinished run back to delta mode."""
    seeding_done = (F.col("process_status") == COMPLETED) & (
        F.col("chunk_days") == SEEDED_CHUNK
    )
    return update_with_audit_columns(
        control, seeding_done, now, user, chunk_days=F.lit(DELTA_CHUNK)
    )


def _watermark() -> Column:
    return F.col("last_success_run")


def _is_in_progress() -> Column:
    return F.col("process_status") == IN_PROGRESS


def _chunk_interval() -> Column:
    max_days = MAX_CHUNK_DAYS
    return F.expr(
        f"make_dt_interval(greatest(least(chunk_days, {max_days}), -{max_days}))"
    )


def _distinct_process_names(processes: DataFrame) -> DataFrame:
    return (
        processes.select("process_name").filter("process_name IS NOT NULL").distinct()
    )
