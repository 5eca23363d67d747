"""Versioned storage for the warehouse's Parquet tables.

Parquet cannot be updated in place, so a job has Spark write a table's next state to a new
folder (a :class:`PendingWrite`) and then commits it. Each commit adds a small numbered manifest
that lists the current folders of every table. Readers therefore never see a partial write,
multi-table commits are atomic, and a crash leaves the previous state current. Nothing is deleted.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tideload.errors import WriteConflict
from tideload.sources import layouts
from tideload.sources.files import Folder
from tideload.sources.ranges import KeyRangeIndex, RewritePlan, resolve_data_paths
from tideload.sources.tables import Table

Result = TypeVar("Result")

MAX_CONFLICT_RETRIES = 5

_publish_lock = threading.RLock()


@dataclass(frozen=True)
class PendingWrite:
    """A change to one table that is written but not yet committed.

    ``based_on`` holds the table's folders at read time, for conflict detection, or None if the
    change does not depend on them. ``metrics`` were observed during the write and include ``rows``.
    """

    table: str
    added: tuple[str, ...] = ()
    removed: tuple[str, ...] = ()
    based_on: tuple[str, ...] | None = None
    metrics: Mapping[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of a table or some of its partitions, unaffected by later writes."""

    warehouse: Warehouse
    table: Table
    folders: tuple[str, ...]
    whole_table: tuple[str, ...]

    @property
    def rows(self) -> DataFrame:
        return self.warehouse.read_folders(self.table, self.folders)

    @cached_property
    def ranges(self) -> KeyRangeIndex:
        """The key range index over a clustered table's files."""
        return KeyRangeIndex(self.warehouse.spark, self.table, self.folders)

    def rows_near(self, keys_df: DataFrame) -> DataFrame:
        """Read the snapshot, pruning files by key range if ``keys_df`` has the clustering key."""
        if self.table.clustering and self.table.clustering.key in keys_df.columns:
            return self.ranges.rows_near(keys_df)
        return self.rows

    def partitions(self, values: Iterable[str]) -> Snapshot:
        """Prune the snapshot to these partitions, plus any attached files not yet partitioned."""
        return replace(
            self, folders=layouts.prune_folders(self.table, self.folders, set(values))
        )

    def draft_replace(self, rows: DataFrame, **metrics: Column) -> PendingWrite:
        """Prepare an overwrite of this snapshot with ``rows``.

        For a clustered table they are counted and sampled first, so they should be cheap to read.
        """
        if not self.table.clustering:
            return self._draft(rows, metrics)
        plan = KeyRangeIndex(self.warehouse.spark, self.table).plan_rewrite(
            rows, rows.count()
        )
        return self.draft_files(plan, plan.deal(rows), **metrics)

    def draft_change(
        self,
        delta_df: DataFrame,
        delta_count: int,
        transform: Callable[[DataFrame], DataFrame],
        **metrics: Column,
    ) -> PendingWrite:
        """Prepare a write of ``transform(rows)``, which may only affect keys in ``delta_df``.

        For a clustered table, only the files covering those keys are transformed and replaced.
        ``delta_count`` is the delta's approximate row count, used to size the new files.
        """
        if not self.table.clustering:
            return self._draft(transform(self.rows), metrics)
        plan = self.ranges.plan_rewrite(delta_df, delta_count)
        return self.draft_files(plan, plan.deal(transform(plan.stored)), **metrics)

    def draft_files(
        self, plan: RewritePlan, partitioned_df: DataFrame, **metrics: Column
    ) -> PendingWrite:
        """Prepare a write that replaces the files ``plan`` read with the rows it partitioned."""
        pending_write = self._draft(plan.in_order(partitioned_df), metrics)
        bounds_path = plan.write_bounds(
            pending_write.added, self.warehouse.new_folder(self.table)
        )
        return replace(pending_write, added=(bounds_path,))

    def draft_extend(self, rows: DataFrame, **metrics: Column) -> PendingWrite:
        """Prepare an append that conflicts if the table has changed since this snapshot."""
        pending_write = self.warehouse.draft_append(self.table, rows, **metrics)
        return replace(pending_write, based_on=self.whole_table)

    def draft_clear(self) -> PendingWrite:
        """Prepare to delete this snapshot's rows. The table keeps its schema and stays readable."""
        return PendingWrite(
            self.table.name, removed=self.folders, based_on=self.whole_table
        )

    def _draft(self, rows: DataFrame, metrics: Mapping[str, Column]) -> PendingWrite:
        return replace(self.draft_extend(rows, **metrics), removed=self.folders)


class Warehouse:
    """Reads and writes the versioned tables under ``root``.

    Threads of one application may share a warehouse on any file system. Separate applications may
    write concurrently only where a rename fails if the destination exists, as on HDFS.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self._version = 0
        self._state: dict[str, dict] = {"tables": {}, "counters": {}}
        self._turn = threading.RLock()

    def snapshot(self, table: Table) -> Snapshot:
        """Return the table's current snapshot, for reading or as the base of a pending write."""
        folders = tuple(self._current()["tables"].get(table.name, ()))
        return Snapshot(self, table, folders, folders)

    def read(self, table: Table) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it was never written."""
        return self.snapshot(table).rows

    def read_folders(self, table: Table, folders: Sequence[str]) -> DataFrame:
        return table.read(self.spark, resolve_data_paths(self.spark, folders))

    def new_folder(self, table: Table) -> str:
        return self.folder / f"{table.name}/{uuid.uuid4().hex}"

    def folders(self) -> dict[str, tuple[str, ...]]:
        """Return the current folders of every table, keyed by table name."""
        return {name: tuple(paths) for name, paths in self._current()["tables"].items()}

    def unused(self) -> list[str]:
        """List superseded and uncommitted folders, for retention cleanup while no job runs."""
        folders_by_table = self.folders()
        root = self.folder / ""
        folders = [
            folder
            for table_folders in folders_by_table.values()
            for folder in table_folders
        ]
        paths = (
            path.removeprefix(root)
            for path in folders + resolve_data_paths(self.spark, folders)
        )
        in_use = {"/".join(path.split("/")[:2]) for path in paths}
        tables = filter(self.folder.exists, folders_by_table)
        write_dirs = (
            f"{table}/{write_id}"
            for table in tables
            for write_id in self.folder.names(table)
        )
        return [root + write_dir for write_dir in write_dirs if write_dir not in in_use]

    def attach(self, table: Table, path: str) -> None:
        """Idempotently add existing Parquet files to a table, without copying or modifying them."""
        source_folder = Folder(self.spark, path)
        if not source_folder.exists():
            raise FileNotFoundError(f"there is nothing to attach at {path}")
        self.publish(
            PendingWrite(
                table.name, added=(source_folder.path,), removed=(source_folder.path,)
            )
        )

    def draft_append(
        self, table: Table, rows: DataFrame, **metrics: Column
    ) -> PendingWrite:
        """Prepare an append of ``rows``, computing aggregate ``metrics`` during the write."""
        observation = Observation()
        metric_columns = (metric.alias(name) for name, metric in metrics.items())
        rows = layouts.repartition_for_write(table, rows).observe(
            observation, F.expr("count(*) AS rows"), *metric_columns
        )
        folders = layouts.write(table, rows, self.new_folder(table))
        observed_metrics = observation.get
        return PendingWrite(
            table.name,
            folders if observed_metrics["rows"] else (),
            metrics=observed_metrics,
        )

    def append(self, table: Table, rows: DataFrame) -> int:
        """Atomically append rows to a table and return the number of rows written."""
        pending_write = self.draft_append(table, rows)
        self.publish(pending_write)
        return pending_write.metrics["rows"]

    def rewrite(
        self, table: Table, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Atomically overwrite a table with ``transform(rows)``.

        Returns the transformed DataFrame, which may have more columns than the table stores. The
        rewrite also compacts the table into one folder per partition, or evenly sized files.
        """

        def attempt_rewrite() -> DataFrame:
            snapshot = self.snapshot(table)
            transformed_df = transform(snapshot.rows)
            self.publish(snapshot.draft_replace(transformed_df))
            return transformed_df

        return self.taking_turns(attempt_rewrite)

    def publish(
        self, *writes: PendingWrite, counters: Mapping[str, int] | None = None
    ) -> None:
        """Atomically commit the pending writes and counters."""
        with _publish_lock:
            while not self._advance(self._current(), writes, counters or {}):
                pass

    def taking_turns(self, transaction: Callable[[], Result]) -> Result:
        """Run :func:`retry_on_conflict` under a thread lock, for tables that every job changes."""
        with self._turn:
            return retry_on_conflict(transaction)

    def counter(self, name: str) -> int:
        """Return a counter committed with the tables, such as a stream's applied batch count."""
        return self._current()["counters"].get(name, 0)

    def _current(self) -> dict[str, dict]:
        """Load the latest state. Versions are contiguous, so exponential search avoids listing."""
        with _publish_lock:
            version, step = self._version, 1
            while step:
                if self.folder.exists(_version_file_path(version + step)):
                    version, step = version + step, step * 2
                else:
                    step //= 2
            if version != self._version:
                self._state = json.loads(self.folder.read(_version_file_path(version)))
                self._version = version
            return self._state

    def _advance(
        self, state: dict, writes: Iterable[PendingWrite], counters: Mapping[str, int]
    ) -> bool:
        """Commit the version after ``state``. Return False if another application already did."""
        tables = dict(state["tables"])
        for write in writes:
            folders, removed = tuple(tables.get(write.table, ())), set(write.removed)
            if write.based_on is not None and write.based_on != folders:
                raise WriteConflict(f"{write.table} changed after it was read")
            tables[write.table] = [
                folder for folder in folders if folder not in removed
            ] + [*write.added]
        next_state = {"tables": tables, "counters": {**state["counters"], **counters}}
        if not self.folder.create(
            _version_file_path(self._version + 1), json.dumps(next_state).encode()
        ):
            return False
        self._version, self._state = self._version + 1, next_state
        return True


def retry_on_conflict(transaction: Callable[[], Result]) -> Result:
    """Run a read-write-commit transaction, retrying it on a write conflict."""
    for _ in range(MAX_CONFLICT_RETRIES):
        with suppress(WriteConflict):
            return transaction()
    return transaction()


def _version_file_path(version: int) -> str:
    return f"_published/{version:012d}.json"
