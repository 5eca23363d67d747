"""Fetch current rows for staged keys, at a cost that scales with key count, not source size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideload.functions.keys import NUMBER, is_valid_key, get_key_kind
from tideload.functions.times import MICROSECOND, TimeWindow
from tideload.operators.changes import pending_requests, read_changes
from tideload.operators.differences import find_mismatched_keys
from tideload.operators.facts import fetch_rows
from tideload.operators.joins import (
    SizedFrame,
    lookup_join,
    prefilter_by_keys,
    store,
    anti_join_keys,
)
from tideload.session import map_concurrently
from tideload.sources.schemas import REQUESTS, TYPED_STAGING, name_partition
from tideload.sources.tables import (
    Clustering,
    DayPartitionReader,
    Source,
    Table,
    TableReader,
    require_fresh,
)
from tideload.sources.warehouse import PendingWrite, Snapshot, Warehouse

# Watermark for replicas of static sources, which never go stale.
MAX_TIMESTAMP = datetime.max


@dataclass(frozen=True)
class KeyedSources:
    """Warehouse replicas of ``sources``, each clustered by its key.

    Implements the table reader interface, so any load or extraction can use it in place of the
    source tables. Key lookups then read only files whose range covers a requested key. A job
    running as of a time after a replica's watermark fails with STALE_COPY to avoid missing changes.
    """

    warehouse: Warehouse
    sources: Sequence[Source]
    max_file_rows: int = Clustering.max_rows

    def copy_of(self, source: Source) -> Table:
        """Return the warehouse table that holds a source's replica."""
        columns = source.table.columns
        secondary_columns = (
            ()
            if source.unique_key
            else tuple(name for name in columns if name != source.key)
        )
        clustering = Clustering(source.key, secondary_columns, self.max_file_rows)
        return Table(
            f"{source.table.name}_by_{source.key}", columns, clustering=clustering
        )

    def store(self, tables: TableReader, now: datetime) -> None:
        """Fully load every source, overwriting any existing replicas in one atomic commit."""
        self._publish(partial(self.draft_whole, tables), self.dates(self.sources, now))

    def refresh(self, tables: TableReader, window: TimeWindow) -> None:
        """Upsert rows changed in ``window`` into the replicas, rewriting only the affected files.

        Requires unique keys to match each changed row to its previous version. A replica's
        watermark advances to the window's end only if there is no gap between it and the window.
        """
        if non_unique_sources := [
            source.name for source in self.sources if not source.unique_key
        ]:
            raise ValueError(
                f"the keys of {', '.join(non_unique_sources)} repeat; store them anew instead"
            )
        start = window.extract_from
        end = window.extract_to or window.extract_from
        sources_to_advance = [
            source for source in self.sources if start <= self.date_of(source) < end
        ]
        self._publish(
            partial(self.draft_changes, tables, window=window),
            self.dates(sources_to_advance, end),
        )

    def date_of(self, source: Source) -> datetime:
        """Return the replica's watermark (exclusive), or ``datetime.min`` if it has none."""
        return (
            datetime.min
            + self.warehouse.counter(self._date_counter(source)) * MICROSECOND
        )

    def dates(self, sources: Iterable[Source], watermark: datetime) -> dict[str, int]:
        """Return counters that, once committed, set each source's :meth:`date_of` watermark."""
        return dict.fromkeys(
            map(self._date_counter, sources), (watermark - datetime.min) // MICROSECOND
        )

    def draft_whole(self, tables: TableReader, source: Source) -> PendingWrite:
        """Prepare a full overwrite of a source's replica."""
        replica = self.warehouse.snapshot(self.copy_of(source))
        return replica.draft_replace(tables.read(source.table))

    def draft_changes(
        self, tables: TableReader, source: Source, window: TimeWindow
    ) -> PendingWrite:
        """Prepare an upsert of rows changed in ``window`` into the replica. Requires unique keys.

        Rows with null keys are dropped, since every overlapping window would duplicate them. Keys
        with a pending reload request are synced regardless of change time; otherwise a load from
        the replica would complete the request with the stale row it was meant to replace.
        """
        replica = self.warehouse.snapshot(self.copy_of(source))
        changes = store(
            read_changes(tables, source, window).filter(F.isnotnull(source.key))
        )
        keys = changes.select(source.key)
        if requested_keys := self._requested_keys(source):
            source_df = store(
                source.table.conform(fetch_rows(tables, source, requested_keys))
            ).rows
            replica_df = source.table.conform(fetch_rows(self, source, requested_keys))
            stale_keys = store(
                find_mismatched_keys(source_df, replica_df, source.key).select(
                    source.key
                )
            )
            reloaded_df = lookup_join(source_df, stale_keys, [source.key], "left_semi")
            changes = store(
                anti_join_keys(changes.rows, stale_keys).unionByName(reloaded_df)
            )
            keys = store(keys.rows.union(stale_keys.rows).distinct())
        if not keys.count:
            return PendingWrite(replica.table.name)

        def replace_changed_rows(df: DataFrame) -> DataFrame:
            return anti_join_keys(df, keys).unionByName(changes.rows)

        return replica.draft_change(keys.rows, changes.count, replace_changed_rows)

    def draft_differences(self, tables: TableReader, source: Source) -> PendingWrite:
        """Prepare a write that reconciles a replica with its source, regardless of change times.

        Both are fully scanned, but only files with mismatched keys are rewritten. This also handles
        deletes, updates without a new change time, and duplicate or null keys.
        """
        replica = self.warehouse.snapshot(self.copy_of(source))
        key = F.col(source.key)
        source_df = source.table.conform(tables.read(source.table))
        diff_df = find_mismatched_keys(source_df, replica.rows, source.key)
        mismatches = store(diff_df, keyless=F.count_if(key.isNull()))
        if not mismatches.count:
            return PendingWrite(replica.table.name)

        keys = SizedFrame(
            mismatches.rows.filter(key.isNotNull()).select(key), mismatches.metrics
        )
        is_mismatched_null_key = key.isNull() & F.lit(mismatches.metrics["keyless"] > 0)
        non_null_key_df = lookup_join(
            prefilter_by_keys(source_df, keys), keys, [source.key], "left_semi"
        )
        replacements = store(
            source_df.filter(is_mismatched_null_key).unionByName(non_null_key_df)
        )

        def replace_mismatched_rows(df: DataFrame) -> DataFrame:
            return anti_join_keys(df.filter(~is_mismatched_null_key), keys).unionByName(
                replacements.rows
            )

        deleted_keys_df = mismatches.rows.filter("_rows = 0").select(key)
        delta_df = replacements.rows.unionByName(
            deleted_keys_df, allowMissingColumns=True
        )
        return replica.draft_change(
            delta_df, replacements.count, replace_mismatched_rows
        )

    def read(self, table: Table) -> DataFrame:
        return self._copy(table).rows

    def read_near(self, table: Table, keys: DataFrame) -> DataFrame:
        return self._copy(table, *keys.columns).rows_near(keys)

    def current_until(self, table: Table) -> datetime:
        return min(map(self.date_of, self._copied_as(table)))

    def _publish(
        self,
        prepare_write: Callable[[Source], PendingWrite],
        watermarks: Mapping[str, int],
    ) -> None:
        pending_writes = map_concurrently(
            self.warehouse.spark, prepare_write, self.sources
        )
        self.warehouse.publish(*pending_writes, counters=watermarks)

    def _date_counter(self, source: Source) -> str:
        return f"_copies/{self.copy_of(source).name}"

    def _requested_keys(self, source: Source) -> SizedFrame | None:
        """Return the source's keys with a pending reload request, or None if there are none."""
        if not source.batch or get_key_kind(source.key_type) != NUMBER:
            return None
        queue = self.warehouse.snapshot(REQUESTS).partitions(
            [name_partition(source.batch)]
        )
        if not queue.folders:
            return None
        key = F.col("record_id").try_cast(source.key_type).alias(source.key)
        keys = store(
            pending_requests(queue.rows, source).select(key).dropna().distinct()
        )
        return keys if keys.count else None

    def _copied_as(self, table: Table) -> list[Source]:
        sources = [source for source in self.sources if source.table.name == table.name]
        if not sources:
            raise KeyError(f"no copy of {table.name} is kept")
        return sources

    def _copy(self, table: Table, *key_columns: str) -> Snapshot:
        """Return a replica of the table, preferring one clustered by any of ``key_columns``."""
        source = max(
            self._copied_as(table), key=lambda candidate: candidate.key in key_columns
        )
        return self.warehouse.snapshot(self.copy_of(source))


@dataclass(frozen=True)
class ReplicaLookupReader:
    """Routes scans to ``originals`` and key lookups to the ``copies`` clustered by that key.

    A load can then find changes in its window's day partitions and fetch the rows from only the
    files covering their keys. Tables without a matching replica fall back to ``originals``.
    """

    originals: TableReader
    copies: KeyedSources

    def read(self, table: Table) -> DataFrame:
        return self.originals.read(table)

    def read_days(self, table: Table, window: TimeWindow) -> DataFrame:
        supports_day_partitions = isinstance(self.originals, DayPartitionReader)
        return (
            self.originals.read_days(table, window)
            if supports_day_partitions
            else self.read(table)
        )

    def read_near(self, table: Table, keys: DataFrame) -> DataFrame:
        clustered_columns = self._copy_keys(table) & set(keys.columns)
        return (
            self.copies.read_near(table, keys)
            if clustered_columns
            else self.read(table)
        )

    def current_until(self, table: Table) -> datetime:
        return (
            self.copies.current_until(table)
            if self._copy_keys(table)
            else MAX_TIMESTAMP
        )

    def _copy_keys(self, table: Table) -> set[str]:
        return {
            source.key
            for source in self.copies.sources
            if source.table.name == table.name
        }


def fetched_rows(source: Source) -> Table:
    """Return the output table that :func:`fetch_staged_rows` writes for a source."""
    return Table(f"fetched_{source.name.lower()}", source.table.columns)


def fetch_staged_rows(
    tables: TableReader, warehouse: Warehouse, sources: Sequence[Source]
) -> dict[str, int]:
    """Write out every row whose key is in typed staging, and return row counts by source name.

    Staged keys are deduplicated, but all source rows sharing a key are included. Null and empty
    keys match nothing. The output tables are overwritten in one atomic commit; staging and the
    sources are not modified. Fails with STALE_COPY if a replica is older than a key's extraction
    time.
    """

    def prepare_write(source: Source) -> PendingWrite:
        staging = warehouse.snapshot(TYPED_STAGING[get_key_kind(source.key_type)])
        staged_df = staging.partitions([name_partition(source.name)]).rows
        key = F.col("record_id").try_cast(source.key_type)
        staged_df = staged_df.filter(
            (F.col("table_source") == source.name) & is_valid_key(key, source.key_type)
        )
        max_extracted_at = F.max("extracted_at")
        distinct_keys_df = staged_df.groupBy(key.alias(source.key)).agg(
            max_extracted_at.alias("extracted_at")
        )
        keys = store(distinct_keys_df, latest=max_extracted_at)
        require_fresh(tables, source.table, keys.metrics["latest"])
        output_snapshot = warehouse.snapshot(fetched_rows(source))
        return output_snapshot.draft_replace(
            fetch_rows(tables, source, keys.select(source.key))
        )

    pending_writes = map_concurrently(warehouse.spark, prepare_write, sources)
    warehouse.publish(*pending_writes)
    return {
        source.name: write.metrics["rows"]
        for source, write in zip(sources, pending_writes)
    }
