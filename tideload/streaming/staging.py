"""Stage changed keys as they arrive, instead of in a nightly batch."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideload.functions.keys import is_valid_key
from tideload.functions.times import OVERLAP, timestamp_literal
from tideload.operators.facts import ChangeFeed, read_near
from tideload.operators.joins import prefilter_by_keys, store
from tideload.operators.lateness import is_late
from tideload.session import run_concurrently
from tideload.sources.tables import Clustering, Source, Table, TableReader
from tideload.sources.warehouse import PendingWrite, Warehouse
from tideload.streaming.sinks import (
    UNTIL_CAUGHT_UP,
    Trigger,
    merge_batch,
    write_stream_to_warehouse,
    taken,
)


def change_staging_table(feed: ChangeFeed) -> Table:
    """Define the staging table for (key, change time) pairs that arrived on time."""
    columns = {name: feed.table.columns[name] for name in (feed.key, feed.changed_at)}
    return Table(f"{feed.table.name}_staged", columns)


def late_versions_table(feed: ChangeFeed) -> Table:
    """Define the table of late records, with change and commit times. Their keys need a reload."""
    column_names = (feed.version, feed.key, feed.changed_at, feed.committed_at)
    return Table(
        f"{feed.table.name}_late",
        {name: feed.table.columns[name] for name in column_names},
    )


def parent_staging_table(parent: Source) -> Table:
    """Define the staging table for the distinct parent keys referenced by changed children."""
    columns = {
        parent.key: parent.key_type,
        "child_changes": "bigint",
        "last_child_change": "timestamp_ntz",
        "has_parent": "boolean",
    }
    return Table(
        f"{parent.table.name}_staged", columns, clustering=Clustering(parent.key)
    )


def stage_changes(
    versions: DataFrame,
    warehouse: Warehouse,
    feed: ChangeFeed,
    overlap: timedelta = OVERLAP,
    trigger: Trigger = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Deduplicate and stage on-time changes, and route late ones to a separate table.

    A row is late if committed more than ``overlap`` after it changed, regardless of arrival order.
    """
    staging_table = change_staging_table(feed)
    late_condition = is_late(feed, overlap)
    dedup_columns = list(staging_table.columns)

    def prepare_staging_write(on_time_df: DataFrame) -> PendingWrite:
        snapshot = warehouse.snapshot(staging_table)
        incoming_df = on_time_df.select(*dedup_columns).distinct()
        if not snapshot.folders:
            return snapshot.draft_extend(incoming_df)
        changed_at = F.col(feed.changed_at)
        changes = store(incoming_df, first=F.min(changed_at), last=F.max(changed_at))
        # Filtering on the batch's time range lets Parquet statistics skip most of the staged data.
        in_batch_range = changed_at.between(
            timestamp_literal(changes.metrics["first"]),
            timestamp_literal(changes.metrics["last"]),
        )
        existing_df = prefilter_by_keys(snapshot.rows.filter(in_batch_range), changes)
        return snapshot.draft_extend(
            changes.rows.join(existing_df, dedup_columns, "left_anti")
        )

    def prepare_writes(batch_df: DataFrame) -> list[PendingWrite]:
        return run_concurrently(
            warehouse.spark,
            lambda: prepare_staging_write(batch_df.filter(~late_condition)),
            lambda: warehouse.snapshot(late_versions_table(feed)).draft_extend(
                batch_df.filter(late_condition)
            ),
        )

    valid_df = feed.usable(versions).select(*late_versions_table(feed).columns)
    return write_stream_to_warehouse(
        valid_df, warehouse, staging_table.name, prepare_writes, trigger
    )


def stage_parents(
    children: DataFrame,
    tables: TableReader,
    warehouse: Warehouse,
    parent: Source,
    child: Source,
    trigger: Trigger = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Maintain a running count of child changes per parent key, including orphaned children.

    The counts are kept in the state store, and each batch upserts those that it changed.
    """
    staging_table = parent_staging_table(parent)
    key = F.col(child.key)
    changed_at = F.col(child.changed_at)

    def prepare_writes(batch_df: DataFrame) -> list[PendingWrite]:
        updated_counts = store(batch_df)
        keys = updated_counts.select(parent.key)
        parents_df = prefilter_by_keys(read_near(tables, parent.table, keys.rows), keys)
        parents_df = parents_df.selectExpr(parent.key, "true AS has_parent")
        parents_df = parents_df if parent.unique_key else parents_df.distinct()
        updates_df = updated_counts.rows.join(parents_df, parent.key, "left").fillna(
            {"has_parent": False}
        )
        return [
            merge_batch(
                warehouse,
                staging_table,
                updates_df,
                [parent.key],
                taken(staging_table.columns),
            )
        ]

    counts_df = (
        children.filter(is_valid_key(key, child.key_type) & changed_at.isNotNull())
        .groupBy(key.alias(parent.key))
        .agg(
            F.count("*").alias("child_changes"),
            F.max(changed_at).alias("last_child_change"),
        )
    )
    stream_name = f"{staging_table.name}_{child.table.name}"
    return write_stream_to_warehouse(
        counts_df, warehouse, stream_name, prepare_writes, trigger
    )
