"""End-of-day readiness results for every known process, including those with no events.

Days close on event time: a day has ended once any completion has a later date.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideload.operators.joins import store
from tideload.operators.readiness import (
    LATEST_FINISH_COLUMNS,
    PROCESS_DAY_KEY,
    ReadinessRule,
    flag,
    build_latest_finish_aggregates,
)
from tideload.session import run_concurrently
from tideload.sources.tables import Partitioning, Table
from tideload.sources.warehouse import PendingWrite, Warehouse
from tideload.streaming.sinks import (
    UNTIL_CAUGHT_UP,
    Trigger,
    merge_batch,
    update_to_greatest,
    write_stream_to_warehouse,
)

_PROCESS_DAY_COLUMNS = {"waiting_process": "string", "finish_day": "date"}
_TIMESTAMP_COLUMNS = dict.fromkeys(LATEST_FINISH_COLUMNS, "timestamp_ntz")

# The job's only running state: the open day and any completions dated after it.
OPEN_DAY = Table("readiness_open_day", _PROCESS_DAY_COLUMNS | _TIMESTAMP_COLUMNS)

DAILY_READINESS_RESULTS = Table(
    "readiness_verdicts",
    _PROCESS_DAY_COLUMNS
    | {"silent": "boolean"}
    | _TIMESTAMP_COLUMNS
    | {"flag": "string"},
    Partitioning("day", "CAST(finish_day AS STRING)"),
)


def evaluate_daily_readiness(
    completions: DataFrame,
    processes: DataFrame,
    warehouse: Warehouse,
    rule: ReadinessRule,
    start_date: date,
    trigger: Trigger = UNTIL_CAUGHT_UP,
    clock: Callable[[], datetime] | None = None,
) -> StreamingQuery:
    """Maintain ``DAILY_READINESS_RESULTS`` from ``start_date`` for single-column ``processes``.

    The batch that closes a day writes a result for each process and evicts the day from the state.
    Processes with no completion that day are marked ``silent`` and flagged N. A late completion is
    never dropped: it corrects the stored result, and only that day's partition is rewritten.

    If a ``clock`` is given, a day closes only once it has also ended by that clock. A row with a
    mistyped year then stays in the state instead of producing results for every day up to it.
    """
    known_processes_df = processes.toDF("waiting_process").dropna().distinct()
    on_match = update_to_greatest(LATEST_FINISH_COLUMNS) | {
        "silent": "old.silent AND new.silent"
    }
    day = F.col("finish_day")

    def prepare_writes(batch_df: DataFrame) -> list[PendingWrite]:
        state = warehouse.snapshot(OPEN_DAY)
        incoming_df = batch_df.groupBy(*PROCESS_DAY_KEY).agg(
            *build_latest_finish_aggregates(rule, F.col("finished_at"))
        )
        combined_df = state.rows.withColumn("was_open", day).unionByName(
            incoming_df, allowMissingColumns=True
        )
        max_exprs = (
            F.max(name).alias(name) for name in (*LATEST_FINISH_COLUMNS, "was_open")
        )
        process_days = store(
            combined_df.groupBy(*PROCESS_DAY_KEY).agg(*max_exprs),
            was=F.min("was_open"),
            now=F.max(day),
        )
        if not process_days.count:
            return []
        previous_open_day = process_days.metrics["was"] or date.min
        latest_day = process_days.metrics["now"]
        open_day = (
            max(min(latest_day, clock().date()), previous_open_day)
            if clock
            else latest_day
        )
        first_due_day, next_state_df = max(
            previous_open_day, start_date
        ), process_days.rows.filter(day >= open_day)
        if open_day < latest_day:
            # The next batch reads the open day from the earliest state row, so add a sentinel row.
            sentinel_df = OPEN_DAY.to_frame(warehouse.spark, [{"finish_day": open_day}])
            next_state_df = OPEN_DAY.conform(next_state_df).union(sentinel_df)

        closed_days_df = process_days.rows.filter(
            (day >= start_date) & (day < open_day)
        )
        results_df = closed_days_df.withColumn("silent", F.lit(False)).join(
            known_processes_df, "waiting_process", "left_semi"
        )
        if first_due_day < open_day:
            day_offset = F.explode(
                F.sequence(F.lit(0), F.lit((open_day - first_due_day).days - 1))
            )
            date_spine_df = known_processes_df.withColumn("offset", day_offset).select(
                "waiting_process",
                F.date_add(F.lit(first_due_day), "offset").alias("finish_day"),
            )
            results_df = results_df.join(date_spine_df, PROCESS_DAY_KEY, "full").fillna(
                {"silent": True}
            )
        return run_concurrently(
            warehouse.spark,
            lambda: merge_batch(
                warehouse,
                DAILY_READINESS_RESULTS,
                results_df,
                PROCESS_DAY_KEY,
                on_match,
                _with_flag,
            ),
            lambda: state.draft_replace(next_state_df),
        )

    dated_df = completions.filter("finished_at IS NOT NULL")
    dated_df = dated_df.withColumn("finish_day", F.col("finished_at").cast("date"))
    return write_stream_to_warehouse(
        dated_df, warehouse, DAILY_READINESS_RESULTS.name, prepare_writes, trigger
    )


def _with_flag(verdicts: DataFrame) -> DataFrame:
    return verdicts.withColumn("flag", flag())
