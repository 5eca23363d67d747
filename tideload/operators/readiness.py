"""Determine whether a consumer is ready to run from the completions of its dependencies.

Completion records have the columns ``waiting_process``, ``finished_process`` and ``finished_at``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideload.functions.times import TimeWindow
from tideload.operators.joins import store
from tideload.operators.ordered import (
    WindowFrame,
    RunningAggregate,
    with_running_aggregates,
)

# Readiness flags: ready to run, not ready, could not be determined.
RUN, WAIT, BROKEN = "T", "N", "B"

PROCESS_DAY_KEY = ["waiting_process", "finish_day"]
LATEST_FINISH_COLUMNS = ["last_required", "last_trigger", "last_consumer"]


@dataclass(frozen=True)
class ReadinessRule:
    """The names of the three processes in a readiness check.

    The ``consumer`` should run on a day on which the ``required`` feed and the ``trigger`` have
    both finished, unless it has itself finished at or after the latest trigger.
    """

    required: str
    trigger: str
    consumer: str


def get_day_window(day: date) -> TimeWindow:
    midnight = datetime.combine(day, time.min)
    return TimeWindow(midnight, midnight + timedelta(days=1))


def build_latest_finish_aggregates(
    rule: ReadinessRule, finished_at: Column
) -> list[Column]:
    """Build ``LATEST_FINISH_COLUMNS``: the latest finish time of each process in the rule."""
    processes = (rule.required, rule.trigger, rule.consumer)
    return [
        F.max(F.when(F.col("finished_process") == process, finished_at)).alias(name)
        for name, process in zip(LATEST_FINISH_COLUMNS, processes)
    ]


def reason() -> Column:
    """Return READY or the first blocking reason, based on ``LATEST_FINISH_COLUMNS``."""
    return F.expr(
        "CASE WHEN last_required IS NULL THEN 'NO_REQUIRED' "
        "WHEN last_trigger IS NULL THEN 'NO_TRIGGER' "
        "WHEN last_consumer >= last_trigger THEN 'ALREADY_RAN' ELSE 'READY' END"
    )


def flag() -> Column:
    """Return the readiness flag (T or N), based on ``LATEST_FINISH_COLUMNS``."""
    return F.when(reason() == "READY", RUN).otherwise(WAIT)


def get_latest_completions(completions_df: DataFrame) -> DataFrame:
    """Return the latest finish time of each dependency, per waiting process and day."""
    return (
        _with_finish_day(completions_df)
        .filter("finished_process IS NOT NULL")
        .groupBy("waiting_process", "finished_process", "finish_day")
        .agg(F.max("finished_at").alias("last_finished_at"))
    )


def compute_readiness_for_day(
    completions_df: DataFrame, rule: ReadinessRule, day: date
) -> DataFrame:
    """Compute each waiting process's flag for ``day``, even if it has no completions that day."""
    finished_at_on_day = F.when(
        get_day_window(day).contains("finished_at"), F.col("finished_at")
    )
    return (
        completions_df.filter("waiting_process IS NOT NULL")
        .groupBy("waiting_process")
        .agg(*build_latest_finish_aggregates(rule, finished_at_on_day))
        .withColumn("flag", flag())
    )


def compute_daily_readiness(
    completions_df: DataFrame, rule: ReadinessRule
) -> DataFrame:
    """Compute each waiting process's flag for every day on which it has a completion."""
    finish_aggs = build_latest_finish_aggregates(rule, F.col("finished_at"))
    return (
        _with_finish_day(completions_df)
        .groupBy(*PROCESS_DAY_KEY)
        .agg(*finish_aggs)
        .withColumn("flag", flag())
    )


def compute_ready_intervals(
    completions_df: DataFrame, rule: ReadinessRule
) -> DataFrame:
    """Compute the continuous intervals within each day during which a consumer was ready.

    Within a day, only a consumer completion ends an interval, so these completions split the day
    into sessions (``spell``) with at most one interval each. The interval starts once the trigger
    has finished in that session and the required feed has finished that day.
    """
    process = F.col("finished_process")
    finished_at = F.col("finished_at")
    events_df = (
        _with_finish_day(completions_df)
        .filter(process.isin(rule.required, rule.trigger, rule.consumer))
        .distinct()
        .withColumn("consumes", process == rule.consumer)
    )
    # On timestamp ties the consumer sorts last, so the tied rows belong to the session it ends.
    sessionized_df = with_running_aggregates(
        store(events_df),
        PROCESS_DAY_KEY,
        ["finished_at", "consumes"],
        spell=RunningAggregate(
            "max", F.when(F.col("consumes"), finished_at), WindowFrame.BEFORE
        ),
        required_at=RunningAggregate(
            "min", F.when(process == rule.required, finished_at), WindowFrame.THROUGH
        ),
    )
    sessions_df = sessionized_df.groupBy(*PROCESS_DAY_KEY, "spell").agg(
        F.min("required_at").alias("required_at"),
        F.min(F.when(process == rule.trigger, finished_at)).alias("triggered_at"),
        F.max(F.when(F.col("consumes"), finished_at)).alias("consumed_at"),
    )
    return (
        sessions_df.filter("required_at IS NOT NULL AND triggered_at IS NOT NULL")
        .selectExpr(
            "waiting_process",
            "greatest(required_at, triggered_at) AS ready_from",
            "coalesce(consumed_at, CAST(date_add(finish_day, 1) AS TIMESTAMP_NTZ)) AS ready_until",
            "consumed_at IS NOT NULL AS consumed",
        )
        .filter("ready_from < ready_until")
    )


def _with_finish_day(completions_df: DataFrame) -> DataFrame:
    valid_df = completions_df.filter(
        "waiting_process IS NOT NULL AND finished_at IS NOT NULL"
    )
    return valid_df.selectExpr("*", "CAST(finished_at AS DATE) AS finish_day")
