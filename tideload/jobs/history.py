"""Maintain an SCD Type 2 history table from a change feed with late-arriving versions."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideload.functions.times import TimeWindow, timestamp_literal
from tideload.jobs.process import DEFAULT_USER, Process, WatermarkPurpose
from tideload.operators.history import HistoryTable
from tideload.operators.joins import (
    SizedFrame,
    lookup_join,
    prefilter_by_keys,
    split_by_prefilter,
    store,
)
from tideload.sources.logs import AuditLog
from tideload.sources.schemas import COMPLETED, IN_PROGRESS, OPEN_RUN
from tideload.sources.tables import TableReader
from tideload.sources.warehouse import Snapshot, Warehouse, retry_on_conflict

MERGE_HISTORY_STEP = "MERGE HISTORY"


@dataclass(frozen=True)
class HistoryReport:
    """Counts of the keys with new versions and of their recomputed validity periods."""

    keys: int
    periods: int


@dataclass(frozen=True)
class HistoryLoad:
    """Merges feed versions committed since the process's watermark into ``history``.

    Only keys with new versions are recomputed, each from its earliest new change time onward. A
    late-arriving version may split a stored period or merge two; the result always matches a full
    load of everything committed so far. A process without a control row starts from the beginning.
    """

    tables: TableReader
    warehouse: Warehouse
    history: HistoryTable
    process: str
    user: str = DEFAULT_USER

    def run(self, now: datetime) -> HistoryReport:
        """Load versions committed before ``now`` into the history, then advance the watermark.

        The load is idempotent, even after a crash between the two steps. The watermark does not
        move back if ``now`` is earlier.
        """
        process = Process(self.warehouse, self.process, self.user)
        audit = AuditLog(self.warehouse)
        with audit.failures(self.process, OPEN_RUN):
            process.claim(WatermarkPurpose.HISTORY_LOAD)
            window = TimeWindow(process.mark(datetime.min), now)
        audit.record(self.process, OPEN_RUN, IN_PROGRESS, window=window)

        with audit.failures(self.process, MERGE_HISTORY_STEP, window):
            report = retry_on_conflict(lambda: self._merge(window, now))
        audit.record(
            self.process, MERGE_HISTORY_STEP, COMPLETED, report.periods, window
        )

        process.advance(now, mark=max(now, window.extract_from))
        return report

    def _merge(self, window: TimeWindow, now: datetime) -> HistoryReport:
        snapshot = self.warehouse.snapshot(self.history.table)
        if window.extract_from == datetime.min and not snapshot.folders:
            return self._publish_first(snapshot, window)
        changed_keys = self._touched_keys(window)
        return HistoryReport(
            changed_keys.count,
            changed_keys.count and self._publish(snapshot, changed_keys, now),
        )

    def _arrived(self, window: TimeWindow) -> DataFrame:
        feed = self.history.feed
        return self.tables.read(feed.table).filter(window.contains(feed.committed_at))

    def _touched_keys(self, window: TimeWindow) -> SizedFrame:
        """Return keys committed in the window, with their earliest change time as ``_since``."""
        feed = self.history.feed
        batch_df = self._arrived(window)
        changed_keys_df = (
            feed.usable(batch_df)
            .groupBy(feed.key)
            .agg(F.min(feed.changed_at).alias("_since"))
        )
        return store(changed_keys_df, earliest=F.min("_since"))

    def _publish_first(self, snapshot: Snapshot, window: TimeWindow) -> HistoryReport:
        """Run the initial load in one feed scan: with no watermark or data, all versions are new."""
        states_df = self.history.states(self._arrived(window))
        # Each key has exactly one open-ended period, so counting those gives the key count.
        periods = store(
            self.history.periods(states_df), keys=F.count_if(F.isnull("valid_to"))
        )
        if periods.count:
            write = snapshot.draft_change(
                periods.rows, periods.count, periods.rows.unionByName
            )
            self.warehouse.publish(write)
        return HistoryReport(periods.metrics["keys"], periods.count)

    def _publish(
        self, snapshot: Snapshot, changed_keys: SizedFrame, now: datetime
    ) -> int:
        history = self.history
        feed = self.history.feed
        keys = changed_keys.select(self.history.key)
        changed_at = F.col(feed.changed_at)

        def join_changed_keys(df: DataFrame) -> DataFrame:
            return lookup_join(
                prefilter_by_keys(df, keys), changed_keys, [feed.key], "inner"
            )

        # Both bounds are literals so they can be pushed down to the feed scan for data skipping.
        is_committed = F.col(feed.committed_at) < timestamp_literal(now)
        is_recent = changed_at >= timestamp_literal(changed_keys.metrics["earliest"])
        versions_df = join_changed_keys(
            self.tables.read(feed.table).filter(is_committed & is_recent)
        )
        states_df = history.states(versions_df.filter(changed_at >= F.col("_since")))

        # The period in effect just before a key's first new change supplies its prior state, so
        # earlier versions need not be read.
        needs_recompute = F.expr("valid_to IS NULL OR valid_to >= _since")
        prior_state_df = join_changed_keys(snapshot.rows_near(keys.rows)).filter(
            needs_recompute
        )
        prior_state_df = prior_state_df.filter("valid_from < _since").select(
            states_df.columns
        )
        periods = store(history.periods(states_df.union(prior_state_df)))

        def replace_periods(df: DataFrame) -> DataFrame:
            candidate_df, unaffected_df = split_by_prefilter(df, keys)
            retained_df = lookup_join(candidate_df, changed_keys, [feed.key]).filter(
                F.isnull("_since") | ~needs_recompute
            )
            merged_df = periods.rows.unionByName(retained_df.drop("_since"))
            return (
                merged_df
                if unaffected_df is None
                else merged_df.unionByName(unaffected_df)
            )

        self.warehouse.publish(
            snapshot.draft_change(periods.rows, periods.count, replace_periods)
        )
        return periods.count
