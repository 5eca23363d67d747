"""Warehouse logs: append-only Parquet, partitioned by day and independent of warehouse commits.

Single entries are written directly to the file system rather than by a Spark job. They are
therefore persisted immediately, even when the failure being logged is that Spark cannot run jobs.
"""

from __future__ import annotations

import io
import threading
import time
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from typing import Any

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tideload.errors import LOAD_FAILED, LoadError
from tideload.functions.times import TimeWindow, timestamp_literal
from tideload.session import get_shuffle_parallelism
from tideload.sources.files import Folder
from tideload.sources.schemas import FAILED, FAILURE, LOAD_LOG, OWNED_AUDIT_LOG
from tideload.sources.tables import Table
from tideload.sources.warehouse import Warehouse

MAX_MESSAGE_LENGTH = 4000

# Size of the ID range that monotonically_increasing_id() reserves for each task.
IDS_PER_TASK = 1 << 33


class _MonotonicClock:
    """A clock in epoch nanoseconds that is strictly increasing within this application."""

    def __init__(self) -> None:
        self._lock, self._last = threading.Lock(), 0

    def read(self, after: int = 0) -> int:
        with self._lock:
            self._last = max(time.time_ns(), self._last + 1, after + 1)
            return self._last


_clock = _MonotonicClock()


def format_error(error: BaseException) -> str:
    return f"{type(error).__name__}: {error}"


def read_log(warehouse: Warehouse, table: Table, since: date = date.min) -> DataFrame:
    """Read a log table, pruning partitions before ``since`` without listing their files."""
    days = (
        warehouse.folder.names(table.name)
        if warehouse.folder.exists(table.name)
        else []
    )
    paths = [
        warehouse.folder / f"{table.name}/{day}"
        for day in days
        if day >= since.isoformat()
    ]
    if not paths:
        return table.to_frame(warehouse.spark, [])
    return warehouse.spark.read.schema(table.ddl).parquet(
        *paths, recursiveFileLookup=True
    )


def follow_log(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read a log table as a streaming DataFrame."""
    spark = warehouse.spark
    folder = Folder(spark, warehouse.folder / table.name).make()
    reader = spark.readStream.schema(table.ddl)
    reader = reader.option("maxBytesPerTrigger", get_shuffle_parallelism(spark) << 30)
    return reader.parquet(folder.path, recursiveFileLookup=True)


def append_log_rows(warehouse: Warehouse, table: Table, df: DataFrame) -> None:
    """Append a DataFrame of entries to a log table."""
    table.conform(df).write.parquet(warehouse.folder / _make_log_path(table))


def _append_log_entry(
    warehouse: Warehouse, table: Table, entry: Mapping[str, Any]
) -> None:
    buffer = io.BytesIO()
    pq.write_table(table.to_arrow([entry]), buffer)
    warehouse.folder.create(f"{_make_log_path(table)}.parquet", buffer.getvalue())


def _make_log_path(table: Table) -> str:
    return f"{table.name}/{date.today()}/{uuid.uuid4().hex}"


class AuditLog:
    """Step-level event log for all processes. New entries are attributed to ``owner``, if given.

    ``log_id`` is the writer's clock in nanoseconds, so it needs no coordination. It is unique and
    increasing within an application; ordering across applications is subject to clock skew.
    """

    def __init__(self, warehouse: Warehouse, owner: str | None = None):
        self.warehouse = warehouse
        self.owner = owner

    def read(self, since: date = date.min) -> DataFrame:
        return read_log(self.warehouse, OWNED_AUDIT_LOG, since)

    def by_owner(self, since: date = date.min) -> DataFrame:
        """Read entries with ``process_name`` set to the owning process, for reporting."""
        return _with_owner_as_process(self.read(since))

    def follow_by_owner(self) -> DataFrame:
        """Return the streaming equivalent of :meth:`by_owner`."""
        return _with_owner_as_process(follow_log(self.warehouse, OWNED_AUDIT_LOG))

    def last_id(self) -> int:
        """Return a high-water mark: no existing ``log_id`` exceeds it, and every later one will."""
        return _clock.read()

    def record(
        self,
        process: str,
        step: str,
        status: str,
        row_count: int = 0,
        window: TimeWindow | None = None,
        message: str | None = None,
    ) -> None:
        """Write one event immediately with the current timestamp, truncating a long message."""
        entry = {
            "log_id": _clock.read(),
            "run_timestamp": datetime.now(),
            "process_name": process,
            "step_name": step,
            "rows_processed": row_count,
            "status": status,
            "error_message": message and message[:MAX_MESSAGE_LENGTH],
            "extract_from": window and window.extract_from,
            "extract_to": window and window.extract_to,
            "owner": self.owner or process,
        }
        _append_log_entry(self.warehouse, OWNED_AUDIT_LOG, entry)

    def record_all(self, entries_df: DataFrame) -> None:
        """Append entries in bulk, filling in the ID, timestamp and owner columns.

        ``log_id`` preserves the row order within each partition of ``entries_df``.
        """
        num_tasks = get_shuffle_parallelism(self.warehouse.spark)
        observation = Observation()
        id_offset = (
            F.monotonically_increasing_id() % IDS_PER_TASK * num_tasks
            + F.spark_partition_id()
        )
        log_df = entries_df.coalesce(num_tasks).withColumns(
            {
                "log_id": id_offset + _clock.read(),
                "run_timestamp": timestamp_literal(datetime.now()),
                "error_message": F.substring("error_message", 1, MAX_MESSAGE_LENGTH),
                "owner": F.coalesce(F.lit(self.owner), "process_name"),
            }
        )
        log_df = log_df.observe(observation, F.max("log_id").alias("last_id"))
        append_log_rows(self.warehouse, OWNED_AUDIT_LOG, log_df)
        _clock.read(after=observation.get["last_id"] or 0)

    @contextmanager
    def failures(
        self, process: str, step: str, window: TimeWindow | None = None
    ) -> Iterator[None]:
        """Log an exception in the block as FAILED, annotate it with the step and re-raise it."""
        try:
            yield
        except Exception as error:
            self.record(
                process, step, FAILED, window=window, message=format_error(error)
            )
            error.add_note(f"in step {step} of {process}")
            raise


def _with_owner_as_process(entries_df: DataFrame) -> DataFrame:
    return entries_df.withColumn(
        "process_name", F.coalesce("owner", "process_name")
    ).drop("owner")


class LoadLog:
    """The log of a single append run. The run ID is its start time as a 20-digit number."""

    def __init__(self, warehouse: Warehouse, started_at: datetime):
        self.warehouse = warehouse
        self.run_id = Decimal(started_at.strftime("%Y%m%d%H%M%S%f"))
        self.entries: list[dict[str, Any]] = []

    def read(self) -> DataFrame:
        return read_log(self.warehouse, LOAD_LOG).filter(F.col("run_id") == self.run_id)

    def record(
        self,
        target_table: str,
        status: str,
        row_count: int | None = None,
        message: str | None = None,
    ) -> None:
        """Write the run's next entry immediately with the current timestamp."""
        entry = {
            "run_id": self.run_id,
            "seq": len(self.entries) + 1,
            "target_table": target_table,
            "status": status,
            "rows_affected": row_count,
            "message": message,
            "logged_at": datetime.now(),
        }
        _append_log_entry(self.warehouse, LOAD_LOG, entry)
        self.entries.append(entry)

    def raise_failures(self) -> None:
        """Raise LOAD_FAILED on any logged failure, for callers that cannot use a partial load."""
        failures = [entry for entry in self.entries if entry["status"] == FAILURE]
        if failures:
            reasons = (
                f"{entry['target_table']}: {entry['message']}" for entry in failures
            )
            raise LoadError(LOAD_FAILED, "; ".join(reasons))
