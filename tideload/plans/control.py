"""Bulk control table operations: open and close runs, plan windows and maintain processes."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tideload.insurance import COMPLETIONS, POLICIES, POLICY_SOURCE
from tideload.jobs.control import ControlTable
from tideload.operators import control, runs
from tideload.plans.workspace import NOW, OPERATOR_USER, read, create_workspace
from tideload.sources.schemas import AUDIT_LOG, CONTROL

INITIAL_WATERMARK = datetime(2021, 10, 1)
STALE_RUN_TIMEOUT = timedelta(hours=24)


def open_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Open a run for every process and report its mode and whether it was resumed or rejected."""
    _, warehouse = create_workspace(spark, sf_dir, CONTROL)
    return ControlTable(warehouse).open_all(NOW)


def close_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Close every open run; processes without one are left unchanged and reported with an error."""
    _, warehouse = create_workspace(spark, sf_dir, CONTROL)
    return ControlTable(warehouse).close_all(NOW)


def configure_processes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run control table maintenance and return the updated table.

    Waiting processes are registered, runs open for over a day are abandoned, and processes whose
    seeded load is complete return to delta mode.
    """
    tables, warehouse = create_workspace(spark, sf_dir, CONTROL)
    control_table = ControlTable(warehouse, OPERATOR_USER)
    control_table.maintain(
        _get_waiting_processes(tables.read(COMPLETIONS)),
        INITIAL_WATERMARK,
        STALE_RUN_TIMEOUT,
        NOW,
    )
    return control_table.read()


def restore_watermarks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore every watermark recoverable from the audit log and return the control table."""
    tables, warehouse = create_workspace(spark, sf_dir, CONTROL)
    control_table = ControlTable(warehouse, OPERATOR_USER)
    control_table.restore_marks(tables.read(AUDIT_LOG), NOW)
    return control_table.read()


def watermark_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview a restore by listing processes whose audit log and control table watermarks differ."""
    return runs.find_watermark_drift(
        read(spark, sf_dir, AUDIT_LOG), read(spark, sf_dir, CONTROL)
    )


def read_watermarks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the watermark of every waiting process.

    A missing watermark is reported both as a cold start and as an error.
    """
    waiting_df = _get_waiting_processes(read(spark, sf_dir, COMPLETIONS))
    return control.read_watermarks(waiting_df, read(spark, sf_dir, CONTROL))


def active_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the frozen extraction window of every process in the control table or audit log."""
    control_df = read(spark, sf_dir, CONTROL)
    audit_df = read(spark, sf_dir, AUDIT_LOG)
    processes_df = control_df.select("process_name").union(
        audit_df.select("process_name")
    )
    return control.active_windows(processes_df, control_df)


def active_run_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count in-progress runs per process; staging can be cleaned up for processes with none."""
    return control.active_run_counts(read(spark, sf_dir, CONTROL))


def plan_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the extraction windows that each process must load to catch up."""
    return control.plan_windows(read(spark, sf_dir, CONTROL), NOW)


def pending_rows_per_process(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of policies each process's next run would stage, and its total backlog."""
    policies_df = read(spark, sf_dir, POLICIES)
    return control.pending_rows(
        read(spark, sf_dir, CONTROL), policies_df, POLICY_SOURCE, NOW
    )


def _get_waiting_processes(completions_df: DataFrame) -> DataFrame:
    return completions_df.selectExpr("waiting_process AS process_name")
