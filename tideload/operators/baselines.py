"""Per-step baselines, trained on audit log entries before a cutoff and evaluated on the rest."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideload.functions.times import timestamp_literal, seconds_between
from tideload.operators.joins import lookup_join, store
from tideload.operators.ordered import (
    WindowFrame,
    RunningAggregate,
    with_running_aggregates,
    with_median,
)
from tideload.operators.runs import PROCESS_KEY, is_extraction_event, is_merge_event
from tideload.operators.skew import detect_skew


def step_duration_model(audit: DataFrame, train_before: datetime) -> DataFrame:
    """Fit a linear regression of duration on row count per step, and report its MAE on later runs.

    A step's duration is the number of seconds since the previous log entry of the same process.
    """
    previous = RunningAggregate(
        "max", F.struct("log_id", "run_timestamp"), WindowFrame.BEFORE
    )
    samples = store(
        with_running_aggregates(audit, PROCESS_KEY, ["log_id"], previous=previous)
        .filter(is_extraction_event() | is_merge_event())
        .filter("previous IS NOT NULL AND rows_processed IS NOT NULL")
        .select(
            "step_name",
            "rows_processed",
            seconds_between(
                F.col("previous.run_timestamp"), F.col("run_timestamp")
            ).alias("took"),
            (F.col("run_timestamp") < timestamp_literal(train_before)).alias("trains"),
        )
    ).rows

    has_variance = "min(rows_processed) < max(rows_processed)"
    slope = f"if({has_variance}, coalesce(regr_slope(took, rows_processed), 0), 0)"
    coefficients = store(
        samples.filter("trains")
        .groupBy("step_name")
        .agg(
            F.count("*").alias("train_rows"),
            F.expr(f"avg(took) - {slope} * avg(rows_processed) AS base_seconds"),
            F.expr(f"{slope} AS seconds_per_row"),
        )
    )
    test_metrics = (
        lookup_join(samples.filter("NOT trains"), coefficients, ["step_name"], "inner")
        .groupBy("step_name")
        .agg(
            F.count("*").alias("test_rows"),
            F.expr(
                "avg(abs(took - base_seconds - seconds_per_row * rows_processed)) AS test_mae"
            ),
        )
    )
    return coefficients.rows.join(test_metrics, "step_name", "left").selectExpr(
        "step_name",
        "train_rows",
        "zeroifnull(test_rows) AS test_rows",
        "base_seconds",
        "seconds_per_row",
        "test_mae",
    )


def load_time_forecast(
    pending: DataFrame, windows: DataFrame, model: DataFrame, steps: Sequence[str]
) -> DataFrame:
    """Forecast the duration, in seconds, of each process's next run and of its full catch-up.

    Joins the results of ``pending_rows`` and ``plan_windows``, and estimates a run by summing the
    ``model``'s predictions for ``steps``. Forecasts are null if any step is missing from the model.
    """
    coefficients = model.filter(F.col("step_name").isin(*steps)).collect()
    has_all_steps = len(coefficients) == len(steps)
    intercept, slope = (
        F.lit(sum(row[name] for row in coefficients) if has_all_steps else None).cast(
            "double"
        )
        for name in ("base_seconds", "seconds_per_row")
    )
    run_counts = windows.groupBy(*PROCESS_KEY).agg(
        F.count("extract_to").alias("runs_needed")
    )
    runs_needed = F.col("runs_needed")
    return pending.join(run_counts, PROCESS_KEY).withColumns(
        {
            "next_seconds": intercept * F.least(runs_needed, F.lit(1))
            + slope * F.col("next_rows"),
            "catch_up_seconds": intercept * runs_needed + slope * F.col("backlog_rows"),
        }
    )


def row_count_anomalies(
    audit: DataFrame,
    train_before: datetime,
    min_history: int = 5,
    tolerance: float = 5.0,
) -> DataFrame:
    """Score extraction row counts from the cutoff onward against their process and step's history.

    ``expected_rows`` is the historical median and ``spread`` the median absolute deviation (MAD).
    A count over ``tolerance`` MADs away is ``anomalous``. All three are null on too little history.
    """
    step_key = ["process_name", "step_name"]
    counts = audit.filter(
        is_extraction_event() & F.col("rows_processed").isNotNull()
    ).select(
        "log_id",
        *step_key,
        "rows_processed",
        (F.col("run_timestamp") < timestamp_literal(train_before)).alias("trains"),
    )
    skew = detect_skew(counts, step_key)
    is_train = F.col("trains")
    deviation = F.expr("abs(rows_processed - expected_rows)")
    train_counts = F.when(is_train, F.col("rows_processed"))
    counts = with_median(
        counts, step_key, train_counts, "expected_rows", skew, min_history
    )
    counts = with_median(counts, step_key, F.when(is_train, deviation), "spread", skew)
    scored = counts.filter(~is_train).drop("trains")
    return scored.withColumn("anomalous", deviation > tolerance * F.col("spread"))
