"""Bulk updates to the control table across all processes."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideload.functions.times import (
    OVERLAP,
    interval_literal,
    timestamp_literal,
    format_timestamp_seconds,
)
from tideload.jobs.process import CLOSED_RUN_MESSAGE, DEFAULT_USER, RESUMED_RUN_MESSAGE
from tideload.operators import control as operators
from tideload.operators.runs import get_logged_watermarks
from tideload.sources.logs import AuditLog
from tideload.sources.schemas import (
    CLOSE_RUN,
    COMPLETED,
    CONTROL,
    FAILED,
    IN_PROGRESS,
    OPEN_RUN,
    WARNING,
)
from tideload.sources.warehouse import Warehouse


class ControlTable:
    """A warehouse's control table. Every change is attributed to ``user``."""

    def __init__(self, warehouse: Warehouse, user: str = DEFAULT_USER):
        self.warehouse = warehouse
        self.user = user
        self.audit = AuditLog(warehouse)

    def read(self) -> DataFrame:
        return self.warehouse.read(CONTROL)

    def open_all(self, now: datetime, overlap: timedelta = OVERLAP) -> DataFrame:
        """Open a run for every process; return all rows, each with its run mode and outcome."""
        opened_df = self.warehouse.rewrite(
            CONTROL, lambda df: operators.open_runs(df, now, self.user)
        )
        error = F.col("error")
        window = (
            F.col("last_success_run") - interval_literal(overlap),
            F.col("target_run"),
        )
        self._audit_all(
            opened_df,
            OPEN_RUN,
            F.when(
                F.col("resumed"),
                _build_audit_event(WARNING, F.lit(RESUMED_RUN_MESSAGE)),
            ),
            F.when(
                error.isNull(),
                _build_audit_event(IN_PROGRESS, F.col("run_mode"), window),
            ),
            F.when(error.isNotNull(), _build_audit_event(FAILED, error)),
        )
        return opened_df

    def close_all(self, now: datetime) -> DataFrame:
        """Close every open run; return all rows, with ``error`` set where no run was open."""
        closed_df = self.warehouse.rewrite(
            CONTROL, lambda df: operators.close_runs(df, now, self.user)
        )
        error = F.col("error")
        message = F.concat(
            F.lit(CLOSED_RUN_MESSAGE),
            format_timestamp_seconds(F.col("last_success_run")),
        )
        event = F.when(
            error.isNull(), _build_audit_event(COMPLETED, message)
        ).otherwise(_build_audit_event(FAILED, error))
        self._audit_all(closed_df, CLOSE_RUN, event)
        return closed_df

    def maintain(
        self,
        processes_df: DataFrame,
        initial_watermark: datetime,
        run_timeout: timedelta,
        now: datetime,
    ) -> None:
        """Register new processes, abandon timed-out runs and end finished seeding in one write."""

        def apply_maintenance(df: DataFrame) -> DataFrame:
            # End seeding first so that a seeded run abandoned here stays seeded.
            df = operators.end_seeding(df, now, self.user)
            df = operators.abandon_runs(df, run_timeout, now, self.user)
            return operators.register_processes(
                df, processes_df, initial_watermark, now, self.user
            )

        self.warehouse.rewrite(CONTROL, apply_maintenance)

    def restore_marks(self, audit_df: DataFrame, now: datetime) -> None:
        """Restore all watermarks recoverable from an audit log, inserting any missing processes."""
        watermarks_df = get_logged_watermarks(audit_df)
        self.warehouse.rewrite(
            CONTROL,
            lambda df: operators.upsert_watermarks(df, watermarks_df, now, self.user),
        )

    def _audit_all(self, outcomes_df: DataFrame, step: str, *events: Column) -> None:
        self.audit.record_all(
            outcomes_df.select(
                "process_name",
                F.lit(step).alias("step_name"),
                F.lit(0).alias("rows_processed"),
                F.inline(F.array_compact(F.array(*events))),
            )
        )


def _build_audit_event(
    status: str, message: Column, window: tuple[Column, Column] | None = None
) -> Column:
    extract_from, extract_to = window or (
        timestamp_literal(None),
        timestamp_literal(None),
    )
    return F.struct(
        F.lit(status).alias("status"),
        message.alias("error_message"),
        extract_from.alias("extract_from"),
        extract_to.alias("extract_to"),
    )
