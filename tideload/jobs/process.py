"""Manage the watermark and run lifecycle of a single process in the control table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta
from enum import IntEnum
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tideload import errors
from tideload.errors import LoadError
from tideload.functions.times import OVERLAP, TimeWindow, timestamp_literal
from tideload.operators.control import (
    DELTA_CHUNK,
    SEEDED_CHUNK,
    close_runs,
    open_runs,
    update_with_audit_columns,
)
from tideload.session import run_concurrently
from tideload.sources.logs import AuditLog
from tideload.sources.schemas import (
    CLOSE_RUN,
    COMPLETED,
    CONTROL,
    IN_PROGRESS,
    OPEN_RUN,
    WARNING,
)
from tideload.sources.warehouse import PendingWrite, Warehouse

DEFAULT_USER = "loader"

RESUMED_RUN_MESSAGE = (
    "The previous run did not complete; resuming from the last committed mark."
)
CLOSED_RUN_MESSAGE = "Mark moved to "

ERROR_MESSAGES = {
    errors.MISSING_WATERMARK: "has no control row",
    errors.DUPLICATE_WATERMARK: "has more than one control row",
    errors.NO_ACTIVE_RUN: "has no run in progress",
    errors.CLOCK_BEHIND: "would get a ceiling that is not after its mark",
    errors.INVALID_CLOSE: "has no open run with a ceiling",
    errors.FOREIGN_MARK: "holds the mark of another kind of job, which would miss changes",
}


class WatermarkPurpose(IntEnum):
    """The type of job whose progress a watermark tracks. The numeric values are persisted."""

    FACT_LOAD = 1
    FEED_LOAD = 2
    KEY_EXTRACTION = 3
    HISTORY_LOAD = 4
    SOURCE_COPY = 5


@dataclass(frozen=True)
class Run:
    """An open run. All of its steps use the same fixed time window."""

    window: TimeWindow
    opened_at: datetime
    seeded: bool


@dataclass(frozen=True)
class ControlRow:
    """A row of the control table, with defaults for a new process."""

    process_name: str
    last_success_run: datetime
    target_run: datetime | None = None
    chunk_days: int = DELTA_CHUNK
    process_status: str = COMPLETED
    updated_at: datetime | None = None
    updated_by: str | None = None

    @classmethod
    def of(cls, row: Row) -> ControlRow:
        return cls(*(row[name] for name in CONTROL.columns))

    @property
    def seeded(self) -> bool:
        return self.chunk_days == SEEDED_CHUNK

    def run(self, overlap: timedelta) -> Run:
        window = TimeWindow.since(self.last_success_run, self.target_run, overlap)
        return Run(window, self.updated_at, self.seeded)


def find_control_row(control_df: DataFrame, name: str) -> ControlRow | None:
    """Return the control row for a process, or None if it does not exist."""
    rows = control_df.filter(_matches_process_name(name)).take(2)
    return ControlRow.of(_get_row_or_raise(rows, name)) if rows else None


def get_delta_window(
    control_df: DataFrame, name: str, now: datetime, overlap: timedelta = OVERLAP
) -> TimeWindow:
    """Return the window covering all pending changes for a process, regardless of its load mode."""
    row = _get_row_or_raise(
        control_df.filter(_matches_process_name(name)).take(2), name
    )
    return TimeWindow.since(row.last_success_run, now, overlap)


def preview_next_run(
    control_df: DataFrame, name: str, now: datetime, overlap: timedelta = OVERLAP
) -> Run:
    """Return the next run for a process without persisting it. Raise if it could not be opened."""
    opened_df = open_runs(
        control_df.filter(_matches_process_name(name)), now, DEFAULT_USER
    )
    return ControlRow.of(_get_row_or_raise(opened_df.take(2), name)).run(overlap)


class Process:
    """Reads and updates the control row for process ``name``, attributing updates to ``user``.

    Each update applies the table-wide control operators to this row only. The result is observed
    while Spark writes the next table version, which is published only if the update is valid.
    """

    def __init__(self, warehouse: Warehouse, name: str, user: str = DEFAULT_USER):
        self.warehouse = warehouse
        self.name = name
        self.user = user
        self.audit = AuditLog(warehouse)
        self._last_read: tuple[tuple[str, ...], ControlRow | None] = ((), None)

    def find(self) -> ControlRow | None:
        """Return the stored control row, or None if it does not exist."""
        snapshot, (cached_folders, row) = (
            self.warehouse.snapshot(CONTROL),
            self._last_read,
        )
        if cached_folders != snapshot.folders:
            row = find_control_row(snapshot.rows, self.name)
            self._last_read = snapshot.folders, row
        return row

    def row(self) -> ControlRow:
        """Return the stored control row, or raise MISSING_WATERMARK."""
        if row := self.find():
            return row
        raise _build_load_error(errors.MISSING_WATERMARK, self.name)

    def mark(self, default: datetime | None = None) -> datetime:
        """Return the watermark. With no control row, return ``default`` or raise MISSING_WATERMARK."""
        row = self.find() if default else self.row()
        return row.last_success_run if row else default

    def claim(self, purpose: WatermarkPurpose) -> None:
        """Reserve the watermark for one job type. Raise FOREIGN_MARK if another type has used it.

        Advancing another job's watermark would skip changes that job has not loaded yet.
        """
        counter_name = f"_marks/{self.name}"
        if not self.warehouse.counter(counter_name):
            self.warehouse.publish(counters={counter_name: purpose})
        if self.warehouse.counter(counter_name) != purpose:
            raise _build_load_error(errors.FOREIGN_MARK, self.name)

    def active_run(self, overlap: timedelta = OVERLAP) -> Run:
        """Return the active run, or raise NO_ACTIVE_RUN. Its window is independent of the current time."""
        row = self.find()
        if row is None or row.process_status != IN_PROGRESS:
            raise _build_load_error(errors.NO_ACTIVE_RUN, self.name)
        return row.run(overlap)

    def open(
        self,
        now: datetime,
        overlap: timedelta = OVERLAP,
        validate_upper_bound: bool = True,
    ) -> Run:
        """Store a new upper bound and set IN_PROGRESS, warning if the last run did not complete.

        If ``validate_upper_bound`` is set, reject an upper bound that is not after the watermark.
        """
        process_filter = _matches_process_name(self.name)
        opened_row = self._change(
            lambda rows: open_runs(
                rows, now, self.user, process_filter, validate_upper_bound
            )
        )
        if opened_row.resumed:
            self.audit.record(self.name, OPEN_RUN, WARNING, message=RESUMED_RUN_MESSAGE)
        return ControlRow.of(opened_row).run(overlap)

    def close(self, now: datetime, *write_fns: Callable[[], PendingWrite]) -> datetime:
        """Advance the watermark to the run's upper bound, record it in the audit log, and return it.

        The pending writes returned by ``write_fns`` are committed atomically with the watermark.
        """
        process_filter = _matches_process_name(self.name)
        return self._move_mark(
            lambda rows: close_runs(rows, now, self.user, process_filter), write_fns
        )

    def advance(
        self, now: datetime, *pending_writes: PendingWrite, mark: datetime | None = None
    ) -> None:
        """Like :meth:`close`, but set the watermark to ``mark`` or ``now``, inserting the row if missing."""

        def upsert_watermark(rows: DataFrame) -> DataFrame:
            return self._set(
                self._registered(rows, now),
                now,
                last_success_run=timestamp_literal(mark or now),
            )

        self._move_mark(
            upsert_watermark, [lambda write=write: write for write in pending_writes]
        )

    def abandon(self, now: datetime) -> None:
        """End an open run without advancing the watermark, so that the next run covers its window."""
        values = {
            "target_run": timestamp_literal(None),
            "process_status": F.lit(COMPLETED),
        }
        self._change(lambda rows: self._set(rows, now, **values))

    def configure(
        self, chunk_days: int, now: datetime, first_mark: datetime | None = None
    ) -> None:
        """Set the load mode: 0 for delta, -1 for seeded, or a backfill chunk size in days.

        If ``first_mark`` is given, a process with no control row is registered with that watermark.
        """

        def set_load_mode(rows: DataFrame) -> DataFrame:
            rows = self._registered(rows, first_mark) if first_mark else rows
            return self._set(rows, now, chunk_days=F.lit(chunk_days))

        if chunk_days < SEEDED_CHUNK:
            raise ValueError(f"{chunk_days} is neither a chunk size nor a mode")
        existing_row = self.find()
        if existing_row is None or existing_row.chunk_days != chunk_days:
            self._change(set_load_mode)

    def _set(self, rows: DataFrame, now: datetime, **values: Column) -> DataFrame:
        return update_with_audit_columns(
            rows, _matches_process_name(self.name), now, self.user, **values
        )

    def _registered(self, rows: DataFrame, mark: datetime) -> DataFrame:
        if self.find():
            return rows
        new_row = asdict(ControlRow(self.name, mark))
        return rows.union(CONTROL.to_frame(rows.sparkSession, [new_row]))

    def _move_mark(
        self,
        transform: Callable[[DataFrame], DataFrame],
        write_fns: Sequence[Callable[[], PendingWrite]],
    ) -> datetime:
        with self.audit.failures(self.name, CLOSE_RUN):
            watermark = self._change(transform, write_fns).last_success_run
        self.audit.record(
            self.name, CLOSE_RUN, COMPLETED, message=f"{CLOSED_RUN_MESSAGE}{watermark}"
        )
        return watermark

    def _change(
        self,
        transform: Callable[[DataFrame], DataFrame],
        write_fns: Sequence[Callable[[], PendingWrite]] = (),
    ) -> Row:
        def try_commit() -> Row:
            snapshot = self.warehouse.snapshot(CONTROL)
            updated_df = transform(snapshot.rows)
            row_struct = F.when(
                _matches_process_name(self.name), F.struct(*updated_df.columns)
            )
            write = partial(
                snapshot.draft_replace,
                updated_df,
                own=F.max(row_struct),
                copies=F.count(row_struct),
            )
            control_write, *other_writes = run_concurrently(
                self.warehouse.spark, write, *write_fns
            )
            row = _get_row_or_raise(
                [control_write.metrics["own"]]
                * min(control_write.metrics["copies"], 2),
                self.name,
            )
            self.warehouse.publish(control_write, *other_writes)
            self._last_read = control_write.added, ControlRow.of(row)
            return row

        return self.warehouse.taking_turns(try_commit)


def _matches_process_name(name: str) -> Column:
    return F.col("process_name") == name


def _get_row_or_raise(rows: Sequence[Row], name: str) -> Row:
    """Return a process's single row. Raise if it is missing, duplicated or has an ``error`` code."""
    if len(rows) != 1:
        raise _build_load_error(
            errors.DUPLICATE_WATERMARK if rows else errors.MISSING_WATERMARK, name
        )
    if code := rows[0].asDict().get("error"):
        raise _build_load_error(code, name)
    return rows[0]


def _build_load_error(code: str, name: str) -> LoadError:
    return LoadError(code, f"{name} {ERROR_MESSAGES[code]}")
