"""Standalone extraction: stage changed keys from many sources and advance the watermark in one call.

Sources share staging tables and are distinguished by ``table_source``. Shared staging is a single
table that stores all keys as strings; typed staging has one table each for numeric, string and
date keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame

from tideload.errors import CLOCK_BEHIND, LoadError
from tideload.functions.keys import get_key_kind
from tideload.functions.times import OVERLAP, TimeWindow, timestamp_literal
from tideload.jobs.process import DEFAULT_USER, Process, WatermarkPurpose
from tideload.jobs.staging import StagingUpsertResult, prepare_staging_upsert
from tideload.operators.cascade import ForeignKey, cascade_changes, sort_children_first
from tideload.operators.changes import (
    change_feed,
    changed_keys,
    count_changes_by_key,
    tag_keys,
)
from tideload.operators.control import COLD_START
from tideload.session import map_concurrently
from tideload.sources.logs import AuditLog
from tideload.sources.schemas import (
    IN_PROGRESS,
    OPEN_RUN,
    SHARED_STAGING,
    STAGING_PREFIX,
    SUCCESS,
    TYPED_STAGING,
    extract_step_name,
)
from tideload.sources.tables import Source, Table, TableReader
from tideload.sources.warehouse import PendingWrite, Warehouse


def get_key_count_staging_table(source: Source) -> Table:
    """Return a source's staging table of changed row counts and latest change times per key."""
    metric_columns = {"row_count": "bigint", "last_changed_at": "timestamp_ntz"}
    columns = {
        "record_id": source.key_type,
        **metric_columns,
        "extracted_at": "timestamp_ntz",
    }
    return Table(f"{STAGING_PREFIX}counted_{source.table.name}_{source.key}", columns)


class KeyExtraction:
    """Extracts the keys in ``sources`` that changed between a process's watermark and ``now``.

    If the process has no control row, extraction into shared staging performs a cold start and
    creates one, whereas extraction into typed staging raises an error.
    """

    def __init__(
        self,
        tables: TableReader,
        warehouse: Warehouse,
        sources: Sequence[Source],
        process: str,
        *,
        user: str = DEFAULT_USER,
        overlap: timedelta = OVERLAP,
    ):
        self.tables = tables
        self.warehouse = warehouse
        self.sources = sources
        self.process = Process(warehouse, process, user)
        self.overlap = overlap
        self.audit = AuditLog(warehouse)

    def replace_shared(self, now: datetime) -> None:
        """Overwrite shared staging with this window's keys, without deduplicating them."""
        window = self._begin(now, cold_start=True)

        def stage_source(source: Source) -> PendingWrite:
            step = extract_step_name(source)
            with self.audit.failures(self.process.name, step, window):
                changes_df = change_feed(self.tables, [source], window)
                pending_write = self.warehouse.draft_append(SHARED_STAGING, changes_df)
            self.audit.record(
                self.process.name, step, SUCCESS, pending_write.metrics["rows"], window
            )
            return pending_write

        pending_clear = self.warehouse.snapshot(SHARED_STAGING).draft_clear()
        pending_appends = map_concurrently(
            self.warehouse.spark, stage_source, self.sources
        )
        self.process.advance(now, pending_clear, *pending_appends)

    def accumulate_shared(self, now: datetime) -> None:
        """Upsert this window's keys into shared staging, updating existing keys' timestamps."""
        window = self._begin(now, cold_start=True)
        self.process.advance(
            now, self._accumulate(SHARED_STAGING, self.sources, window).draft
        )

    def accumulate_typed(self, now: datetime) -> None:
        """Upsert each source's keys into the staging table for their type, in a single commit."""
        window = self._begin(now)
        sources_by_kind: dict[str, list[Source]] = {}
        for source in self.sources:
            sources_by_kind.setdefault(get_key_kind(source.key_type), []).append(source)

        def stage_keys(kind: str) -> PendingWrite:
            return self._accumulate(
                TYPED_STAGING[kind], sources_by_kind[kind], window
            ).draft

        self.process.advance(
            now, *map_concurrently(self.warehouse.spark, stage_keys, sources_by_kind)
        )

    def accumulate_typed_by_source(
        self,
        now: datetime,
        on_commit: Callable[[str, StagingUpsertResult], None] | None = None,
    ) -> None:
        """Like :meth:`accumulate_typed`, but commit per source and call ``on_commit`` after each.

        On failure, earlier sources stay staged and the watermark is unchanged, so a rerun updates
        their keys' timestamps and continues with the remaining sources.
        """
        window = self._begin(now)
        for source in self.sources:
            table = TYPED_STAGING[get_key_kind(source.key_type)]
            upsert = self._accumulate(table, [source], window, publish=True)
            if on_commit:
                on_commit(source.name, upsert)
        self.process.advance(now)

    def accumulate_cascading(
        self, now: datetime, foreign_keys: Sequence[ForeignKey]
    ) -> dict[str, DataFrame]:
        """Stage keys that changed directly or through any descendant, one level at a time.

        Returns the keys from :func:`cascade_changes` by source name. The watermark advances only
        after the last level, so a rerun after a failure updates the timestamps of the earlier
        levels' keys and continues with the remaining levels.
        """
        window, levels = self._begin(now), {}
        for source in sort_children_first(self.sources, foreign_keys):
            step = extract_step_name(source)
            table = TYPED_STAGING[get_key_kind(source.key_type)]
            with self.audit.failures(self.process.name, step, window):
                level = cascade_changes(
                    self.tables, source, foreign_keys, levels, window
                )
                upsert = prepare_staging_upsert(
                    self.warehouse, table, tag_keys(level.keys, source), now
                )
                self.warehouse.publish(upsert.draft)
            self.audit.record(self.process.name, step, SUCCESS, upsert.keys, window)
            levels[source.name] = level
        self.process.advance(now)
        return {name: level.keys for name, level in levels.items()}

    def replace_counted(self, now: datetime) -> TimeWindow:
        """Overwrite each source's :func:`get_key_count_staging_table` with this window's keys.

        Returns the window. Raises CLOCK_BEHIND if the watermark is at or after ``now``.
        """
        window = self._begin(now, checks_clock=True)

        def stage_source(source: Source) -> PendingWrite:
            step = extract_step_name(source)
            staging = self.warehouse.snapshot(get_key_count_staging_table(source))
            with self.audit.failures(self.process.name, step, window):
                counts_df = count_changes_by_key(self.tables, source, window)
                pending_write = staging.draft_replace(
                    counts_df.withColumn("extracted_at", timestamp_literal(now))
                )
            self.audit.record(
                self.process.name, step, SUCCESS, pending_write.metrics["rows"], window
            )
            return pending_write

        self.process.advance(
            now, *map_concurrently(self.warehouse.spark, stage_source, self.sources)
        )
        return window

    def _begin(
        self, now: datetime, cold_start: bool = False, checks_clock: bool = False
    ) -> TimeWindow:
        with self.audit.failures(self.process.name, OPEN_RUN):
            self.process.claim(WatermarkPurpose.KEY_EXTRACTION)
            watermark = self.process.mark(COLD_START if cold_start else None)
            if checks_clock and watermark >= now:
                raise LoadError(
                    CLOCK_BEHIND, f"{self.process.name} has already reached {now}"
                )
        window = TimeWindow.since(watermark, now, self.overlap)
        self.audit.record(self.process.name, OPEN_RUN, IN_PROGRESS, window=window)
        return window

    def _accumulate(
        self,
        table: Table,
        sources: Sequence[Source],
        window: TimeWindow,
        publish: bool = False,
    ) -> StagingUpsertResult:
        step = extract_step_name(*sources)
        cast_to_string = table is SHARED_STAGING
        with self.audit.failures(self.process.name, step, window):
            tagged_dfs = (
                tag_keys(
                    changed_keys(self.tables, source, window), source, cast_to_string
                )
                for source in sources
            )
            keys_df = reduce(DataFrame.unionByName, tagged_dfs).distinct()
            upsert = prepare_staging_upsert(
                self.warehouse, table, keys_df, window.extract_to
            )
            if publish:
                self.warehouse.publish(upsert.draft)
        self.audit.record(self.process.name, step, SUCCESS, upsert.keys, window)
        return upsert
