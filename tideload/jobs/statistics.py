"""Incrementally maintain column statistics for a partitioned warehouse table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tideload.functions.times import timestamp_literal
from tideload.operators.statistics import (
    SKETCH_COLUMNS,
    merge_sketches,
    approx_distinct,
    endpoints,
    build_column_sketches,
)
from tideload.sources.layouts import get_folder_partition
from tideload.sources.tables import Partitioning, Table
from tideload.sources.warehouse import Snapshot, Warehouse, retry_on_conflict

TABLE_SCOPE = "all"

STATISTICS_LINEAGE = Table(
    "gathered_from", {"scope": "string", "folders": "array<string>"}
)


@dataclass(frozen=True)
class RefreshReport:
    """The partitions whose statistics a refresh updated, and the folders it scanned."""

    partitions: tuple[str, ...] = ()
    folders_read: tuple[str, ...] = ()


@dataclass(frozen=True)
class StoredStatistics:
    """Per-partition statistics for every column of ``table``, with optional ``histograms``.

    Each partition's statistics record the folders they were computed from. Folders are immutable,
    so comparing their names is enough to detect new data.
    """

    warehouse: Warehouse
    table: Table
    histograms: Sequence[str] = ()

    def __post_init__(self) -> None:
        if not self.table.partitioning:
            raise ValueError(
                f"{self.table.name} has no partitions to keep statistics of"
            )

    @property
    def sketches(self) -> Table:
        """The warehouse table that stores the statistics."""
        columns = {
            **SKETCH_COLUMNS,
            **STATISTICS_LINEAGE.columns,
            "gathered_at": "timestamp_ntz",
        }
        return Table(
            f"{self.table.name}_statistics", columns, Partitioning("of", "scope")
        )

    def refresh(self, now: datetime) -> RefreshReport:
        """Refresh the statistics of changed partitions, setting their ``gathered_at`` to ``now``.

        If a partition only had appends, just the new rows are scanned and their sketches are merged
        into the stored ones. Rewritten partitions are rescanned, and statistics for dropped
        partitions are deleted. Unchanged partitions are neither read nor written.
        """
        return retry_on_conflict(
            lambda: self._refresh(self.warehouse.snapshot(self.sketches), now)
        )

    def read(self, histogram_column: str | None = None) -> DataFrame:
        """Return per-partition statistics and their table-level rollup under ``TABLE_SCOPE``.

        Each ``scope`` and ``column_name`` has ``gathered_at``, exact ``num_rows`` and ``num_nulls``,
        and ``approx_distinct``. If ``histogram_column`` is given, its rows also have ``endpoints``.
        """
        partition_stats_df = self.warehouse.read(self.sketches).drop("folders")
        empty_stats = [
            dict(column_name=name, num_rows=0, num_nulls=0)
            for name in self.table.columns
        ]
        padded_df = partition_stats_df.union(
            self.sketches.to_frame(self.warehouse.spark, empty_stats).drop("folders")
        )
        max_gathered_at = F.max("gathered_at").alias("gathered_at")
        table_stats_df = merge_sketches(
            padded_df.withColumn("scope", F.lit(TABLE_SCOPE)), max_gathered_at
        )

        estimates = [approx_distinct().alias("approx_distinct")]
        if histogram_column:
            endpoints_expr = endpoints(
                DataType.fromDDL(self.table.columns[histogram_column])
            )
            estimates.append(
                F.when(F.col("column_name") == histogram_column, endpoints_expr).alias(
                    "endpoints"
                )
            )
        exact_columns = "scope", "column_name", "gathered_at", "num_rows", "num_nulls"
        return partition_stats_df.unionByName(table_stats_df).select(
            *exact_columns, *estimates
        )

    def _refresh(self, snapshot: Snapshot, now: datetime) -> RefreshReport:
        current = self._folders_by_partition()
        lineage_rows = (
            snapshot.rows.select(*STATISTICS_LINEAGE.columns).distinct().collect()
        )
        previous = {scope: set(folders) for scope, folders in lineage_rows}
        partition_names = sorted({*current, *previous})
        changed = [
            name for name in partition_names if current.get(name) != previous.get(name)
        ]
        if not changed:
            return RefreshReport()

        to_refresh = {name: current[name] for name in changed if name in current}
        append_only = {
            name: previous[name]
            for name in to_refresh
            if name in previous and previous[name] < to_refresh[name]
        }
        folders_to_scan = sorted(
            path
            for name in to_refresh
            for path in to_refresh[name] - append_only.get(name, set())
        )
        df = self.warehouse.read_folders(self.table, folders_to_scan)
        new_stats_df = build_column_sketches(
            df, F.expr(self.table.partitioning.expression), self.histograms
        )
        merged_df = merge_sketches(
            new_stats_df.union(
                snapshot.partitions(append_only).rows.select(new_stats_df.columns)
            )
        )

        new_lineage = [
            {"scope": name, "folders": sorted(folders)}
            for name, folders in to_refresh.items()
        ]
        merged_df = merged_df.join(
            STATISTICS_LINEAGE.to_frame(self.warehouse.spark, new_lineage), "scope"
        )
        refreshed_df = merged_df.withColumn("gathered_at", timestamp_literal(now))
        self.warehouse.publish(snapshot.partitions(changed).draft_replace(refreshed_df))
        return RefreshReport(tuple(changed), tuple(folders_to_scan))

    def _folders_by_partition(self) -> dict[str, set[str]]:
        partition_folders: dict[str, set[str]] = {}
        for folder in self.warehouse.snapshot(self.table).folders:
            partition_folders.setdefault(
                get_folder_partition(self.table, folder), set()
            ).add(folder)
        if None in partition_folders:
            raise ValueError(
                f"compact {self.table.name} first: attached files have no partitions"
            )
        return partition_folders
