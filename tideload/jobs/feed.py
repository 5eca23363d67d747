"""Load a fact table from a change feed instead of the source's current state."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tideload.functions.times import TimeWindow, timestamp_literal
from tideload.jobs.facts import MergeReport, prepare_merge
from tideload.jobs.process import DEFAULT_USER, Process, WatermarkPurpose
from tideload.operators.facts import ChangeFeed, Fact, latest_versions
from tideload.operators.joins import store
from tideload.operators.quality import QualityRule, split_by_rules
from tideload.session import run_concurrently
from tideload.sources.logs import AuditLog
from tideload.sources.schemas import (
    COMPLETED,
    IN_PROGRESS,
    MERGE_FACT,
    OPEN_RUN,
    SUCCESS,
)
from tideload.sources.tables import Table, TableReader
from tideload.sources.warehouse import Warehouse

READ_FEED_STEP = "READ FEED"
QUARANTINE = "QUARANTINE"


@dataclass(frozen=True)
class FeedLoad:
    """Merges feed rows committed since the watermark, quarantining those that violate ``rules``.

    The window is based on commit time, so it needs no overlap and no version is read twice. A
    process without a control row uses ``first_mark``, if given, as its initial watermark.
    """

    tables: TableReader
    warehouse: Warehouse
    feed: ChangeFeed
    fact: Fact
    rules: Sequence[QualityRule]
    process: str
    user: str = DEFAULT_USER
    first_mark: datetime | None = None

    @property
    def quarantine(self) -> Table:
        """The table for invalid versions: all feed columns plus the names of the violated rules."""
        metadata_columns = {"broken_rules": "string", "quarantined_at": "timestamp_ntz"}
        return Table(
            f"{self.feed.table.name}_quarantine",
            {**self.feed.table.columns, **metadata_columns},
        )

    def run(self, now: datetime) -> MergeReport:
        """Commit the fact merge, then commit the quarantined rows together with the new watermark.

        A rerun after a crash between the commits merges the same versions again without duplicating
        quarantined rows. If ``now`` is before the watermark, nothing is read and the watermark is
        unchanged.
        """
        process = Process(self.warehouse, self.process, self.user)
        audit = AuditLog(self.warehouse)
        with audit.failures(self.process, OPEN_RUN):
            process.claim(WatermarkPurpose.FEED_LOAD)
            window = TimeWindow(process.mark(self.first_mark), now)
        audit.record(self.process, OPEN_RUN, IN_PROGRESS, window=window)

        with audit.failures(self.process, MERGE_FACT, window):
            feed_df = self.tables.read(self.feed.table)
            batch_df = feed_df.filter(window.contains(self.feed.committed_at))
            valid_df, invalid_df = split_by_rules(batch_df, self.rules)
            invalid_df = invalid_df.withColumn("quarantined_at", timestamp_literal(now))
            # Count in a separate one-column scan: an Observation is lost if its branch is empty.
            read_count, quarantine_write, report = run_concurrently(
                self.warehouse.spark,
                batch_df.count,
                lambda: self.warehouse.draft_append(self.quarantine, invalid_df),
                lambda: self._draft_merge(valid_df, now),
            )
            self.warehouse.publish(*report.drafts)
        audit.record(self.process, READ_FEED_STEP, SUCCESS, read_count, window)
        audit.record(
            self.process, QUARANTINE, SUCCESS, quarantine_write.metrics["rows"], window
        )
        audit.record(self.process, MERGE_FACT, COMPLETED, report.affected, window)

        process.advance(now, quarantine_write, mark=max(now, window.extract_from))
        return report

    def _draft_merge(self, versions_df: DataFrame, now: datetime) -> MergeReport:
        latest_records = store(
            latest_versions(versions_df, self.feed, self.fact.attributes)
        )
        return prepare_merge(self.warehouse, self.fact, latest_records, now)
