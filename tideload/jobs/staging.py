"""Populate and clear the warehouse's staging tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideload.errors import RUN_ACTIVE, LoadError
from tideload.functions.times import timestamp_literal
from tideload.operators.control import active_run_counts
from tideload.operators.joins import SizedFrame, measure_size, size_metrics, store
from tideload.operators.merge import INSERT, upsert_staging_keys
from tideload.sources.logs import AuditLog
from tideload.sources.schemas import COMPLETED, CONTROL, STAGING_PREFIX, name_partition
from tideload.sources.tables import Source, Table
from tideload.sources.warehouse import PendingWrite, Warehouse

CLEAN_STAGING_STEP = "CLEAN STAGING"


@dataclass(frozen=True)
class StagingUpsertResult:
    """The pending write for a staging upsert, with counts of input keys and inserted keys."""

    draft: PendingWrite
    keys: int
    inserted: int


@dataclass(frozen=True)
class SourceStaging:
    """The keys that one process has staged for one source.

    Each process has its own staging table, so a backfill and the nightly load can run concurrently.
    """

    warehouse: Warehouse
    source: Source
    process: str

    @property
    def table(self) -> Table:
        name = f"{STAGING_PREFIX}{self.source.name.lower()}@{_encode_process_name(self.process)}"
        return Table(
            name, {"record_id": self.source.key_type, "extracted_at": "timestamp_ntz"}
        )

    def read(self) -> DataFrame:
        return self.warehouse.read(self.table)

    def keys(self) -> SizedFrame:
        """Return the staged keys, aliased to the source's key column."""
        return measure_size(self._as_keys(self.read()))

    def replace(
        self, records_df: DataFrame, extracted_at: datetime | None
    ) -> SizedFrame:
        """Overwrite staging with these ``record_id`` values and return them as in :meth:`keys`."""
        keys_df = self._as_keys(records_df)
        staging_df = keys_df.withColumns(
            {
                "record_id": F.col(self.source.key),
                "extracted_at": timestamp_literal(extracted_at),
            }
        )
        pending_write = self.warehouse.snapshot(self.table).draft_replace(
            staging_df, **size_metrics(keys_df)
        )
        self.warehouse.publish(pending_write)
        stored_df = self.warehouse.read_folders(self.table, pending_write.added)
        return SizedFrame(self._as_keys(stored_df), pending_write.metrics)

    def seed(self, keys_df: DataFrame, now: datetime) -> int:
        """Append a single-column DataFrame of keys, from any table, for a seeded run to load."""
        staging_df = keys_df.toDF("record_id").withColumn(
            "extracted_at", timestamp_literal(now)
        )
        return self.warehouse.append(self.table, staging_df)

    def _as_keys(self, staging_df: DataFrame) -> DataFrame:
        return staging_df.select(F.col("record_id").alias(self.source.key))


def prepare_staging_upsert(
    warehouse: Warehouse,
    table: Table,
    keys_df: DataFrame,
    extracted_at: datetime | None,
) -> StagingUpsertResult:
    """Prepare a staging write that inserts new keys and updates the timestamps of existing ones.

    ``keys_df`` must already be deduplicated. For a table shared by several sources, only the
    partitions of sources with incoming keys are read and rewritten.
    """
    snapshot = warehouse.snapshot(table)
    if not snapshot.folders:
        pending_write = snapshot.draft_replace(
            keys_df.withColumn("extracted_at", timestamp_literal(extracted_at))
        )
        return StagingUpsertResult(
            pending_write, pending_write.metrics["rows"], pending_write.metrics["rows"]
        )
    if table.partitioning:
        sized_keys = store(keys_df, sources=F.collect_set("table_source"))
        snapshot = snapshot.partitions(
            map(name_partition, sized_keys.metrics["sources"])
        )
    else:
        sized_keys = store(keys_df)
    if not sized_keys.count:
        return StagingUpsertResult(PendingWrite(table.name), 0, 0)
    insert_count = F.count_if(F.col("action") == INSERT)
    pending_write = snapshot.draft_replace(
        upsert_staging_keys(snapshot.rows, sized_keys, extracted_at),
        inserted=insert_count,
    )
    return StagingUpsertResult(
        pending_write, sized_keys.count, pending_write.metrics["inserted"]
    )


def get_staging_folders(
    warehouse: Warehouse, process: str
) -> dict[str, tuple[str, ...]]:
    """Return the current folders of the shared and process-specific staging tables, by name."""
    return {
        name: folders
        for name, folders in warehouse.folders().items()
        if name.startswith(STAGING_PREFIX)
        and name.split("@")[1:] in ([], [_encode_process_name(process)])
    }


def count_active_runs(warehouse: Warehouse, process: str) -> int:
    """Count the in-progress control rows for ``process``."""
    counts_df = active_run_counts(warehouse.read(CONTROL)).filter(
        F.col("process_name") == process
    )
    row = counts_df.first()
    return row.active_runs if row else 0


def clean_staging(warehouse: Warehouse, process: str, guarded: bool = True) -> None:
    """Clear all staging tables used by ``process``.

    If ``guarded`` is set and the process has a run in progress, raise RUN_ACTIVE instead.
    """
    audit = AuditLog(warehouse)
    with audit.failures(process, CLEAN_STAGING_STEP):
        if guarded and count_active_runs(warehouse, process):
            raise LoadError(RUN_ACTIVE, f"{process} has a run in progress")
        tables = get_staging_folders(warehouse, process).items()
        warehouse.publish(
            *(
                PendingWrite(name, removed=paths, based_on=paths)
                for name, paths in tables
            )
        )
    audit.record(process, CLEAN_STAGING_STEP, COMPLETED)


def _encode_process_name(process: str) -> str:
    return quote(process, safe="")
