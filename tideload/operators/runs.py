"""Run history and status reports derived from the audit log.

The log has no run id, so each process's rows are ordered by ``log_id`` and split into runs at the
OPEN RUN and CLOSE RUN entries. The log may be arbitrarily skewed towards one process.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideload.operators.joins import lookup_join, store
from tideload.operators.ordered import (
    WindowFrame,
    RunningAggregate,
    with_running_aggregates,
)
from tideload.sources.schemas import (
    CLEAR_STAGING,
    CLOSE_RUN,
    COMPLETED,
    FAILED,
    IN_PROGRESS,
    MERGE_FACT,
    OPEN_RUN,
    RUN_BATCH,
    SUCCESS,
    WARNING,
)

PROCESS_KEY = ["process_name"]


def is_open_event() -> Column:
    return F.expr(f"step_name = '{OPEN_RUN}' AND status = '{IN_PROGRESS}'")


def is_extraction_event() -> Column:
    return F.expr(f"status = '{SUCCESS}'")


def is_merge_event() -> Column:
    return F.expr(f"step_name = '{MERGE_FACT}' AND status = '{COMPLETED}'")


def is_close_event() -> Column:
    return F.expr(f"step_name = '{CLOSE_RUN}' AND status = '{COMPLETED}'")


def is_failure_event() -> Column:
    return F.expr(f"status = '{FAILED}'")


def run_history(audit: DataFrame) -> DataFrame:
    """Return one row per run with its outcome and row counts.

    A run spans from its open event up to the next open event of the same process.
    """
    # Project only the values each event type needs, to reduce the shuffle size.
    events_df = audit.filter(F.col("status") != WARNING).select(
        "process_name",
        "log_id",
        "run_timestamp",
        F.when(is_open_event(), F.col("log_id")).alias("opening"),
        F.when(is_open_event(), F.col("extract_from")).alias("extract_from"),
        F.when(is_open_event(), F.col("extract_to")).alias("extract_to"),
        F.when(is_extraction_event(), F.col("rows_processed")).alias("extracted"),
        F.when(is_merge_event(), F.col("rows_processed")).alias("merged"),
        is_close_event().alias("closes"),
        is_failure_event().alias("fails"),
    )
    run_events_df = with_running_aggregates(
        events_df,
        PROCESS_KEY,
        ["log_id"],
        open_log_id=RunningAggregate("max", F.col("opening"), WindowFrame.THROUGH),
        last_opening=RunningAggregate("max", F.col("opening"), WindowFrame.WHOLE),
    )
    outcome_sql = (
        f"CASE WHEN bool_or(closes) THEN '{COMPLETED}' WHEN bool_or(fails) THEN '{FAILED}' "
        "WHEN max(last_opening) > open_log_id THEN 'ABANDONED' ELSE 'OPEN' END"
    )
    return (
        run_events_df.filter("open_log_id IS NOT NULL")
        .groupBy("open_log_id", "process_name")
        .agg(
            F.min_by("run_timestamp", "log_id").alias("started_at"),
            F.max_by("run_timestamp", "log_id").alias("ended_at"),
            F.max("extract_from").alias("extract_from"),
            F.max("extract_to").alias("extract_to"),
            F.expr(outcome_sql).alias("outcome"),
            F.zeroifnull(F.sum("extracted")).alias("rows_extracted"),
            F.zeroifnull(F.sum("merged")).alias("rows_merged"),
        )
    )


def get_step_progress(audit: DataFrame) -> DataFrame:
    """Return each started ``step`` and whether it ``finished``, per ``owner`` and ``attempt``.

    If a run was killed, its unfinished steps are those that were running. ``rows_processed`` is
    null until a step finishes. The fact load is finished once all of its merges have completed.
    """
    open_event = F.when(
        is_open_event(), F.struct("log_id", "extract_from", "extract_to")
    )
    run_events_df = with_running_aggregates(
        audit,
        ["owner"],
        ["log_id"],
        attempt=RunningAggregate(
            "sum", is_open_event().cast("int"), WindowFrame.THROUGH
        ),
        run=RunningAggregate("max", open_event, WindowFrame.THROUGH),
    )
    step_name = F.col("step_name")
    status = F.col("status")
    step = F.when(step_name.isin(RUN_BATCH, MERGE_FACT), F.col("process_name"))
    step = step.when(
        step_name.isin(CLEAR_STAGING, CLOSE_RUN), F.translate(step_name, " ", "_")
    )
    end_count = F.count_if(status.isin(SUCCESS, COMPLETED))
    start_count = F.count_if(status == IN_PROGRESS)
    is_finished = end_count >= F.greatest(start_count, F.lit(1))
    return (
        run_events_df.filter(step.isNotNull() & (F.col("attempt") > 0))
        .groupBy(
            "owner", F.col("attempt").cast("int").alias("attempt"), step.alias("step")
        )
        .agg(
            is_finished.alias("finished"),
            F.when(is_finished, F.sum("rows_processed")).alias("rows_processed"),
            F.max("run.extract_from").alias("extract_from"),
            F.max("run.extract_to").alias("extract_to"),
        )
    )


def outages(audit: DataFrame) -> DataFrame:
    """Return one row per series of consecutive failures, with the next close as its recovery."""
    close_event = F.when(is_close_event(), F.struct("log_id", "run_timestamp"))
    events_df = with_running_aggregates(
        audit.filter(is_failure_event() | is_close_event()),
        PROCESS_KEY,
        ["log_id"],
        recovery=RunningAggregate("min", close_event, WindowFrame.AFTER),
    )
    log_entry = F.struct("log_id", "run_timestamp", "step_name", "error_message")
    return (
        events_df.filter(is_failure_event())
        .groupBy("process_name", "recovery")
        .agg(
            F.min_by(log_entry, "log_id").alias("first"), F.count("*").alias("failures")
        )
        .selectExpr(
            "first.log_id AS first_log_id",
            "process_name",
            "first.run_timestamp AS failed_at",
            "first.step_name AS failed_step",
            "first.error_message",
            "failures",
            "recovery.run_timestamp AS recovered_at",
        )
    )


def coverage_gaps(audit: DataFrame) -> DataFrame:
    """Return the gaps between the extract windows that each process has merged."""
    merges_df = audit.filter(is_merge_event() & F.expr("extract_from < extract_to"))
    covered_until = RunningAggregate("max", F.col("extract_to"), WindowFrame.BEFORE)
    return (
        with_running_aggregates(
            merges_df, PROCESS_KEY, ["extract_from", "log_id"], gap_from=covered_until
        )
        .filter("gap_from < extract_from")
        .selectExpr("process_name", "gap_from", "extract_from AS gap_to")
    )


def get_logged_watermarks(audit: DataFrame) -> DataFrame:
    """Derive each process's watermark from the audit log.

    The watermark is the ``extract_to`` of the last open event before the latest close event.
    """
    last_close_df = (
        audit.filter(is_close_event())
        .groupBy(*PROCESS_KEY)
        .agg(F.max("log_id").alias("closed"))
    )
    return (
        lookup_join(
            audit.filter(is_open_event()), store(last_close_df), PROCESS_KEY, "inner"
        )
        .filter("log_id < closed")
        .groupBy(*PROCESS_KEY)
        .agg(F.max_by("extract_to", "log_id").alias("last_success_run"))
        .filter("last_success_run IS NOT NULL")
    )


def find_watermark_drift(audit: DataFrame, control_df: DataFrame) -> DataFrame:
    """Return the processes whose stored watermark differs from the one in the audit log.

    BEHIND_LOG means an interval will be reloaded. AHEAD_OF_LOG means an interval was skipped,
    unless it was loaded without being logged.
    """
    logged_df = get_logged_watermarks(audit).withColumnRenamed(
        "last_success_run", "logged_mark"
    )
    stored_df = control_df.selectExpr("process_name", "last_success_run AS stored_mark")
    return (
        logged_df.join(stored_df, PROCESS_KEY, "left")
        .filter("NOT stored_mark <=> logged_mark")
        .selectExpr(
            "*",
            "CASE WHEN stored_mark < logged_mark THEN 'BEHIND_LOG' "
            "WHEN stored_mark > logged_mark THEN 'AHEAD_OF_LOG' ELSE 'NO_ROW' END AS finding",
        )
    )


def process_status(audit: DataFrame) -> DataFrame:
    """Return each process's latest log entry, latest close time and failure count.

    A process is ``failing`` until a close event follows its last failure.
    """
    close_id = F.when(is_close_event(), F.col("log_id"))
    outcome_id = F.when(is_close_event() | is_failure_event(), F.col("log_id"))
    return audit.groupBy(*PROCESS_KEY).agg(
        F.max("log_id").alias("last_log_id"),
        F.max_by("step_name", "log_id").alias("last_step"),
        F.max_by("status", "log_id").alias("last_status"),
        F.max_by("run_timestamp", "log_id").alias("last_seen_at"),
        F.max_by("run_timestamp", close_id).alias("last_closed_at"),
        F.count_if(is_failure_event()).alias("failures"),
        F.coalesce(F.max_by(is_failure_event(), outcome_id), F.lit(False)).alias(
            "failing"
        ),
    )
