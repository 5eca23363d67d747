"""Upsert rows into a fact table and incrementally maintain its summary tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tideload.operators.facts import Fact, staged_rows, affected_partitions, upsert_fact
from tideload.operators.joins import SizedFrame, prefilter_by_keys, store
from tideload.operators.merge import INSERT, UPDATE, upsert
from tideload.operators.summaries import SummaryTable
from tideload.session import run_concurrently
from tideload.sources.ranges import FILE_COLUMN
from tideload.sources.tables import TableReader
from tideload.sources.warehouse import (
    PendingWrite,
    Snapshot,
    Warehouse,
    retry_on_conflict,
)


@dataclass(frozen=True)
class MergeReport:
    """The result of a merge. ``gains`` is the net change in the sum of each ``totals`` column.

    ``drafts`` holds the pending writes for the fact table and then its summaries, which must be
    committed together. For a partitioned fact table, ``partitions`` lists the rewritten partitions.
    """

    drafts: tuple[PendingWrite, ...]
    written: int
    inserted: int
    updated: int
    gains: Mapping[str, Decimal]
    partitions: tuple[Row, ...] = ()

    @classmethod
    def of_nothing(cls, fact: Fact) -> MergeReport:
        return cls((), 0, 0, 0, dict.fromkeys(fact.totals, Decimal(0)))

    @property
    def affected(self) -> int:
        return self.inserted + self.updated


def draft_upserted(
    snapshot: Snapshot,
    delta: SizedFrame,
    keys: Sequence[str],
    merge: Callable[
        [DataFrame, DataFrame, Sequence[str], SizedFrame | None], DataFrame
    ],
    **metrics: Column,
) -> PendingWrite:
    """Prepare an upsert into a snapshot using ``merge(target_df, delta_df, keys, key_filter)``.

    For a clustered table, only files whose key range covers a delta key are read. Their rows and
    the delta are co-partitioned by output file, so the join needs no additional shuffle.
    """
    if not snapshot.table.clustering:
        merged_df = merge(snapshot.rows, delta.rows, keys, delta.select(*keys))
        return snapshot.draft_replace(merged_df, **metrics)
    rewrite = snapshot.ranges.plan_rewrite(delta.rows, delta.count)
    merged_df = merge(
        rewrite.deal(rewrite.stored),
        rewrite.deal(delta.rows),
        [FILE_COLUMN, *keys],
        None,
    )
    return snapshot.draft_files(rewrite, merged_df, **metrics)


def prepare_merge(
    warehouse: Warehouse, fact: Fact, delta: SizedFrame, now: datetime
) -> MergeReport:
    """Merge ``delta`` into the fact table without committing. An empty delta writes nothing.

    For a clustered table, only files whose key range covers a delta key are read and rewritten,
    one task per file. For a partitioned table, only the affected partitions are. Any other table
    is rewritten in full.
    """
    if not delta.count:
        return MergeReport.of_nothing(fact)
    snapshot, keys, partitions = (
        warehouse.snapshot(fact.table),
        delta.select(fact.key),
        (),
    )
    if fact.table.partitioning:
        partitions = tuple(
            affected_partitions(snapshot.rows, delta.rows, fact, keys).collect()
        )
        snapshot = snapshot.partitions(row.partition for row in partitions)

    def merge(
        target_df: DataFrame,
        delta_df: DataFrame,
        join_keys: Sequence[str],
        key_filter: SizedFrame | None,
    ) -> DataFrame:
        target_df = target_df.withColumns(
            {f"_earlier_{name}": F.col(name) for name in fact.totals}
        )
        return upsert(
            target_df,
            delta_df,
            join_keys,
            fact.on_match(now),
            fact.on_insert(now),
            key_filter,
        )

    def prepare_summary_write(summary: SummaryTable) -> PendingWrite:
        before_df = prefilter_by_keys(snapshot.rows_near(keys.rows), keys)
        changes = store(
            summary.changes(before_df, upsert_fact(before_df, delta.rows, fact, now))
        )
        return _prepare_summary_update(
            warehouse.snapshot(summary.table), summary, changes
        )

    metrics = {
        "inserted": F.expr(f"count_if(action = '{INSERT}')"),
        "updated": F.expr(f"count_if(action = '{UPDATE}')"),
        **{
            f"gain_{name}": _sum_as_decimal(name) - _sum_as_decimal(f"_earlier_{name}")
            for name in fact.totals
        },
    }
    built_summaries = [
        summary
        for summary in fact.summaries
        if warehouse.counter(_get_summary_marker(summary))
    ]
    pending_writes = run_concurrently(
        warehouse.spark,
        partial(draft_upserted, snapshot, delta, [fact.key], merge, **metrics),
        *(partial(prepare_summary_write, summary) for summary in built_summaries),
    )
    # If a summary is built concurrently, these empty writes conflict and force the merge to retry.
    conflict_guards = [
        PendingWrite(summary.table.name, based_on=())
        for summary in fact.summaries
        if summary not in built_summaries
    ]
    observed_metrics = pending_writes[0].metrics
    net_changes = {
        name: Decimal(observed_metrics[f"gain_{name}"]) for name in fact.totals
    }
    counts = (
        observed_metrics["rows"],
        observed_metrics["inserted"],
        observed_metrics["updated"],
    )
    return MergeReport(
        (*pending_writes, *conflict_guards), *counts, net_changes, partitions
    )


def merge_keys(
    tables: TableReader,
    warehouse: Warehouse,
    fact: Fact,
    keys: SizedFrame,
    now: datetime,
) -> MergeReport:
    """Fetch the current source rows for ``keys`` and atomically merge them into the fact table."""
    source_df = staged_rows(tables, fact, keys)
    return (
        merge_rows(warehouse, fact, source_df, now)
        if keys.count
        else MergeReport.of_nothing(fact)
    )


def merge_rows(
    warehouse: Warehouse, fact: Fact, source_df: DataFrame, now: datetime
) -> MergeReport:
    """Merge ``source_df`` (at most one row per key) into the fact table and commit."""
    delta = store(source_df.select(fact.key, *fact.attributes))

    def merge_and_commit() -> MergeReport:
        report = prepare_merge(warehouse, fact, delta, now)
        warehouse.publish(*report.drafts)
        return report

    return retry_on_conflict(merge_and_commit)


def build_summary(warehouse: Warehouse, fact: Fact, summary: SummaryTable) -> None:
    """Aggregate the full fact table into a summary. Later merges update both atomically.

    Rebuild the summary after adding fact rows outside a merge, such as by attaching files.
    """
    if summary not in fact.summaries:
        raise ValueError(
            f"no merge of {fact.table.name} would keep {summary.table.name} current"
        )

    def build_and_commit() -> None:
        fact_snapshot = warehouse.snapshot(fact.table)
        aggregates = store(summary.of(fact_snapshot.rows))
        conflict_guard = PendingWrite(fact.table.name, based_on=fact_snapshot.folders)
        summary_write = warehouse.snapshot(summary.table).draft_replace(aggregates.rows)
        warehouse.publish(
            summary_write, conflict_guard, counters={_get_summary_marker(summary): 1}
        )

    retry_on_conflict(build_and_commit)


def _get_summary_marker(summary: SummaryTable) -> str:
    return f"_summaries/{summary.table.name}"


def _prepare_summary_update(
    snapshot: Snapshot, summary: SummaryTable, changes: SizedFrame
) -> PendingWrite:
    if not changes.count:
        return PendingWrite(summary.table.name)
    apply_changes = partial(summary.apply, changes=changes.rows)
    return snapshot.draft_change(changes.rows, changes.count, apply_changes)


def _sum_as_decimal(column_name: str) -> Column:
    return F.expr(f"zeroifnull(sum(CAST({column_name} AS DECIMAL(27,2))))")
