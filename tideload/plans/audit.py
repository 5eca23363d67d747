"""Audit log reporting and archiving."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideload.functions.times import timestamp_literal
from tideload.insurance import POLICY_SOURCE
from tideload.operators import baselines, runs
from tideload.plans.control import pending_rows_per_process, plan_windows
from tideload.plans.workspace import create_archive, read
from tideload.session import run_concurrently
from tideload.sources.schemas import AUDIT_LOG, MERGE_FACT, extract_step_name

DURATION_TRAINING_CUTOFF = datetime(2025, 9, 9)
ROW_COUNT_TRAINING_CUTOFF = datetime(2025, 9, 13)
FIRST_ARCHIVED_AT = datetime(2025, 9, 10, 12)


def run_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every run of every process, with its window, outcome and row counts."""
    return runs.run_history(read(spark, sf_dir, AUDIT_LOG))


def failure_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every outage, from its first failure to the next successfully closed run."""
    return runs.outages(read(spark, sf_dir, AUDIT_LOG))


def window_coverage_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the time gaps between each process's loaded windows."""
    return runs.coverage_gaps(read(spark, sf_dir, AUDIT_LOG))


def step_duration_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a linear regression of seconds on row count per step, and evaluate it on the last week."""
    return baselines.step_duration_model(
        read(spark, sf_dir, AUDIT_LOG), DURATION_TRAINING_CUTOFF
    )


def load_time_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast how long each process needs to extract and merge its policy backlog."""
    pending_df, model_df = run_concurrently(
        spark,
        lambda: pending_rows_per_process(spark, sf_dir),
        lambda: step_duration_model(spark, sf_dir),
    )
    steps = [extract_step_name(POLICY_SOURCE), MERGE_FACT]
    return baselines.load_time_forecast(
        pending_df, plan_windows(spark, sf_dir), model_df, steps
    )


def row_count_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag anomalies in the last three days' extraction counts against each step's baseline."""
    return baselines.row_count_anomalies(
        read(spark, sf_dir, AUDIT_LOG), ROW_COUNT_TRAINING_CUTOFF
    )


def archive_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the audit log up to a midday cutoff, then in full, and summarize the daily folders.

    The second call skips days that already have a folder, so the cutoff day stays incomplete.
    """
    audit_df = read(spark, sf_dir, AUDIT_LOG)
    archive = create_archive(spark, AUDIT_LOG, "run_timestamp")
    before_cutoff_df = audit_df.filter(
        F.col("run_timestamp") < timestamp_literal(FIRST_ARCHIVED_AT)
    )
    first_result = archive.add_missing_days(before_cutoff_df)
    archive.add_missing_days(audit_df)
    written_by = F.when(
        F.col("folder_day").isin(list(first_result.created)), 1
    ).otherwise(2)
    return (
        archive.read()
        .groupBy("folder_day")
        .agg(
            written_by.alias("written_by"),
            F.count("*").alias("row_count"),
            F.min("log_id").alias("first_log_id"),
            F.max("log_id").alias("last_log_id"),
        )
    )
