"""Refresh key-clustered source replicas using a dedicated watermark."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from tideload.functions.times import OVERLAP, TimeWindow
from tideload.jobs.fetch import KeyedSources, ReplicaLookupReader
from tideload.jobs.process import DEFAULT_USER, Process, WatermarkPurpose
from tideload.session import map_concurrently
from tideload.sources.schemas import COMPLETED, IN_PROGRESS, OPEN_RUN
from tideload.sources.tables import Source, TableReader
from tideload.sources.warehouse import PendingWrite


@dataclass(frozen=True)
class CopyRefresh:
    """Applies source changes since the process's watermark to the replicas in ``copies``.

    A source without a replica gets a full load. A source with unique keys is refreshed
    incrementally from rows changed in the window and rows with a pending reload request, so other
    deletes are not propagated. All other sources are reconciled key by key, as are those whose
    replica is behind the watermark or has none. Only files containing a changed key are rewritten.
    """

    tables: TableReader
    copies: KeyedSources
    process: str
    user: str = DEFAULT_USER

    def run(self, now: datetime, verify: bool = False) -> dict[str, int]:
        """Refresh the replicas concurrently and return the written row counts by source name.

        ``verify`` reconciles every source with its replica to catch deletes and untracked updates.
        The replicas and the watermark are committed atomically, so a failure changes neither. The
        watermark does not move back if ``now`` is earlier.
        """
        process = Process(self.copies.warehouse, self.process, self.user)
        with process.audit.failures(self.process, OPEN_RUN):
            process.claim(WatermarkPurpose.SOURCE_COPY)
            watermark = process.mark(now)
            window = (
                TimeWindow.since(watermark, now, OVERLAP) if process.find() else None
            )
        process.audit.record(self.process, OPEN_RUN, IN_PROGRESS, window=window)

        def prepare_audited_write(source: Source) -> PendingWrite:
            step = f"COPY {source.name}"
            with process.audit.failures(self.process, step, window):
                has_gap = self.copies.date_of(source) < watermark
                write = self._draft(source, None if verify or has_gap else window)
            process.audit.record(
                self.process, step, COMPLETED, _get_rows_written(write), window
            )
            return write

        sources = self.copies.sources
        pending_writes = map_concurrently(
            self.copies.warehouse.spark, prepare_audited_write, sources
        )
        process.advance(now, *pending_writes, mark=max(now, watermark))
        # A crash here leaves the replica watermarks stale: jobs are rejected, but no data is lost.
        self.copies.warehouse.publish(
            counters=self.copies.dates(sources, max(now, watermark))
        )
        return {
            source.name: _get_rows_written(write)
            for source, write in zip(sources, pending_writes)
        }

    def refreshed_reader(self, now: datetime) -> ReplicaLookupReader:
        """Refresh the replicas and return a reader over them for a load as of ``now``."""
        self.run(now)
        return ReplicaLookupReader(self.tables, self.copies)

    def _draft(self, source: Source, window: TimeWindow | None) -> PendingWrite:
        if not self.copies.warehouse.snapshot(self.copies.copy_of(source)).folders:
            return self.copies.draft_whole(self.tables, source)
        if window and source.unique_key:
            return self.copies.draft_changes(self.tables, source, window)
        return self.copies.draft_differences(self.tables, source)


def _get_rows_written(write: PendingWrite) -> int:
    return write.metrics.get("rows", 0)
