"""Exactly-once streaming sinks for warehouse tables and daily archives.

No stream here has a watermark, so late rows are never dropped. Each micro-batch is aggregated per
key and merged into the affected files (:func:`merge_batch`). Aggregations that span batches keep
their state in RocksDB on the executors' disks rather than on the heap.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tideload.errors import CHECKPOINT_LOST, LoadError
from tideload.jobs.facts import draft_upserted
from tideload.operators.joins import SizedFrame, store
from tideload.operators.merge import upsert
from tideload.sources.archive import DayArchive
from tideload.sources.tables import Table
from tideload.sources.warehouse import PendingWrite, Warehouse, retry_on_conflict

# Keyword arguments for DataStreamWriter.trigger. The default processes all available data and
# then stops; {"processingTime": "5 minutes"} would keep running.
Trigger = Mapping[str, Any]
UNTIL_CAUGHT_UP: Trigger = {"availableNow": True}

# With changelog checkpointing, a batch uploads only the state that it changed.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

_query_start_lock = threading.RLock()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any ``STATE_ON_DISK`` settings that the session has not already set.

    A stream copies the configuration when it starts, so the session can be restored on exit.
    """
    with _query_start_lock:
        unset_keys = [
            name for name in STATE_ON_DISK if spark.conf.get(name, None) is None
        ]
        for name in unset_keys:
            spark.conf.set(name, STATE_ON_DISK[name])
        try:
            yield
        finally:
            for name in unset_keys:
                spark.conf.unset(name)


def write_stream_to_warehouse(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    prepare_writes: Callable[[DataFrame], Sequence[PendingWrite]],
    trigger: Trigger = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Start or resume the stream called ``name``, committing each micro-batch's pending writes.

    The batch counter is committed with them, so a batch that Spark replays after a restart is
    detected and changes nothing. Filter and project ``stream`` beforehand: micro-batch operations
    are not pushed down to the scan. For an aggregated stream, a batch holds the updated groups.
    """
    checkpoint = f"_streams/{name}"
    if warehouse.counter(checkpoint) and not warehouse.folder.exists(checkpoint):
        raise LoadError(CHECKPOINT_LOST, f"{name} would apply its input a second time")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id >= warehouse.counter(checkpoint):
            counters = {checkpoint: batch_id + 1}
            retry_on_conflict(
                lambda: warehouse.publish(*prepare_writes(batch_df), counters=counters)
            )
        else:
            # The state store only advances if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()

    return _start(stream, process_batch, warehouse.folder / checkpoint, trigger)


def write_stream_to_archive(
    stream: DataFrame,
    archive: DayArchive,
    name: str,
    trigger: Trigger = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Append each row to its day partition exactly once, however late it arrives."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        archive.add_delivery(batch_df, f"{name}-{batch_id:08d}")

    return _start(stream, process_batch, archive.folder / f"_streams/{name}", trigger)


def merge_batch(
    warehouse: Warehouse,
    table: Table,
    updates: DataFrame | SizedFrame,
    keys: Sequence[str],
    on_match: Mapping[str, str],
    derive_columns: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> PendingWrite:
    """Prepare an upsert of ``updates`` (one row per key), applying ``derive_columns`` afterwards.

    For a clustered table, only the files covering the keys are rewritten. For a partitioned table,
    only the partitions in the batch are, so the partition value must be determined by the keys.
    """
    snapshot = warehouse.snapshot(table)
    is_materialized = isinstance(updates, SizedFrame)
    if not (snapshot.folders or table.clustering or is_materialized):
        return snapshot.draft_replace(derive_columns(updates))
    delta = updates if is_materialized else store(updates)
    if not delta.count:
        return PendingWrite(table.name)
    if table.partitioning:
        affected_partitions = (
            delta.rows.selectExpr(table.partitioning.expression).distinct().collect()
        )
        snapshot = snapshot.partitions(value for (value,) in affected_partitions)

    def merge(
        target_df: DataFrame,
        source_df: DataFrame,
        join_keys: Sequence[str],
        within: SizedFrame | None,
    ) -> DataFrame:
        return derive_columns(
            upsert(target_df, source_df, join_keys, on_match, within=within)
        )

    return draft_upserted(snapshot, delta, keys, merge)


def taken(columns: Iterable[str]) -> dict[str, str]:
    """Build ``on_match`` expressions that overwrite these columns with the new row's values."""
    return {name: f"new.{name}" for name in columns}


def update_if(condition: str, columns: Sequence[str]) -> dict[str, str]:
    """Build ``on_match`` expressions that use the new row's values if ``condition`` holds."""
    return {name: f"if({condition}, new.{name}, old.{name})" for name in columns}


def update_to_greatest(columns: Sequence[str]) -> dict[str, str]:
    """Build ``on_match`` expressions that keep the greater of the old and new values."""
    return {name: f"greatest(old.{name}, new.{name})" for name in columns}


def _start(
    stream: DataFrame,
    apply: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: Trigger,
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(apply).option(
        "checkpointLocation", checkpoint
    )
    with state_on_disk(stream.sparkSession):
        return writer.outputMode("update").trigger(**trigger).start()
