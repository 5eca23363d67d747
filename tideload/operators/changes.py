"""Change detection: window filters, changed and requested keys, child changes, backfill chunks."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideload.functions.keys import NUMBER, is_valid_key, get_key_kind, format_key
from tideload.functions.times import (
    OVERLAP,
    TimeWindow,
    interval_literal,
    timestamp_literal,
    count_whole_units,
)
from tideload.sources.schemas import PENDING
from tideload.sources.tables import (
    DayPartitionReader,
    Source,
    TableReader,
    require_fresh,
)


def changed_rows(df: DataFrame, source: Source, window: TimeWindow) -> DataFrame:
    """Filter to rows changed in the window. Rows with a null change timestamp are excluded."""
    return df.filter(window.contains(source.changed_at))


def read_changes(reader: TableReader, source: Source, window: TimeWindow) -> DataFrame:
    """Read a source's :func:`changed_rows`, pruning partitions if it is partitioned by day."""
    require_fresh(reader, source.table, window.extract_to)
    can_prune = source.table.day_column and isinstance(reader, DayPartitionReader)
    df = (
        reader.read_days(source.table, window)
        if can_prune
        else reader.read(source.table)
    )
    return changed_rows(df, source, window)


def source_keys(df: DataFrame, source: Source) -> DataFrame:
    """Select each row's key as ``record_id``, keeping duplicates but not null or empty keys."""
    key = F.col(source.key)
    return df.filter(is_valid_key(key, source.key_type)).select(key.alias("record_id"))


def changed_keys(reader: TableReader, source: Source, window: TimeWindow) -> DataFrame:
    """Return the key of every changed row in a source and its children, including duplicates.

    Child keys are not joined to the parent, so orphaned keys are included.
    """
    own_keys = source_keys(read_changes(reader, source, window), source)
    child_keys = (changed_keys(reader, child, window) for child in source.children)
    return reduce(DataFrame.unionByName, child_keys, own_keys)


def count_changes_by_key(
    reader: TableReader, source: Source, window: TimeWindow
) -> DataFrame:
    """Return one row per changed ``record_id``, with its ``row_count`` and ``last_changed_at``."""
    key = F.col(source.key)
    return (
        read_changes(reader, source, window)
        .filter(is_valid_key(key, source.key_type))
        .groupBy(key.alias("record_id"))
        .agg(
            F.count("*").alias("row_count"),
            F.max(source.changed_at).alias("last_changed_at"),
        )
    )


def tag_keys(keys: DataFrame, source: Source, as_text: bool = False) -> DataFrame:
    """Label keys with their ``table_source``, so that sources can share a staging table."""
    key = F.col("record_id")
    key = format_key(key, source.key_type) if as_text else key
    return keys.select(F.lit(source.name).alias("table_source"), key.alias("record_id"))


def change_feed(
    reader: TableReader, sources: Iterable[Source], window: TimeWindow
) -> DataFrame:
    """Union the sources' changed keys as strings, with the window's end as ``extracted_at``."""
    feeds = (
        tag_keys(changed_keys(reader, src, window), src, as_text=True)
        for src in sources
    )
    unioned = reduce(DataFrame.unionByName, feeds)
    return unioned.withColumn("extracted_at", timestamp_literal(window.extract_to))


def pending_requests(queue: DataFrame, source: Source) -> DataFrame:
    """Return the pending reload requests that exactly match the source's name and batch."""
    return queue.filter(
        (F.col("status") == PENDING)
        & (F.col("table_source") == source.name)
        & (F.col("batch_name") == source.batch)
    )


def requested_keys(df: DataFrame, source: Source, queue: DataFrame) -> DataFrame:
    """Return the source keys that have a pending reload request, regardless of change timestamp.

    Requests use numeric record IDs, so the result is empty for string or date keys.
    """
    keys = source_keys(df, source)
    if get_key_kind(source.key_type) != NUMBER:
        return keys.filter(F.lit(False))
    # Deduplicate first so that a hot key cannot skew a shuffle join. When the queue is small
    # enough to broadcast, Catalyst pushes the join back below the deduplication.
    keys = keys if source.unique_key else keys.distinct()
    return keys.join(pending_requests(queue, source), "record_id", "left_semi")


def keys_to_refresh(
    reader: TableReader, source: Source, window: TimeWindow, queue: DataFrame
) -> DataFrame:
    """Return the distinct changed and requested keys that a run stages for a source."""
    requested = requested_keys(reader.read(source.table), source, queue)
    return changed_keys(reader, source, window).unionByName(requested).distinct()


def parents_of_changed_children(
    reader: TableReader, source: Source, window: TimeWindow
) -> DataFrame:
    """Return the source rows that have a changed child. Orphaned children are ignored.

    Children are aggregated per parent before the join, so high fan-out does not cause join skew.
    """
    child_changes = (
        read_changes(reader, child, window)
        .filter(is_valid_key(F.col(child.key), child.key_type))
        .select(F.col(child.key).alias(source.key), F.col(child.changed_at).alias("at"))
        for child in source.children
    )
    changes_by_parent = (
        reduce(DataFrame.unionByName, child_changes)
        .groupBy(source.key)
        .agg(
            F.count("*").alias("changed_children"),
            F.max("at").alias("last_child_change"),
        )
    )
    parent_changed = F.coalesce(window.contains(source.changed_at), F.lit(False))
    parents = reader.read(source.table).select(
        source.key, parent_changed.alias("parent_changed")
    )
    return changes_by_parent.join(parents, source.key)


def chunk_keys(
    df: DataFrame,
    source: Source,
    start: datetime,
    now: datetime,
    chunk_size: timedelta,
    overlap: timedelta = OVERLAP,
) -> DataFrame:
    """Compute the keys that each backfill chunk from ``start`` to ``now`` would stage, in one pass.

    Each row is assigned arithmetically, by its change timestamp, to the chunk that contains it
    and to any later chunk whose overlap covers it.
    """
    last_chunk = -((start - now) // chunk_size) - 1
    key = F.col(source.key)
    interval = interval_literal(chunk_size)
    offset = F.col(source.changed_at) - timestamp_literal(start)
    first = F.greatest(count_whole_units(offset, interval), F.lit(0))
    last = F.least(
        count_whole_units(offset + interval_literal(overlap), interval),
        F.lit(last_chunk),
    )
    chunk_start = timestamp_literal(start) + interval * F.col("chunk_no")
    return (
        changed_rows(df, source, TimeWindow.since(start, now, overlap))
        .filter(is_valid_key(key, source.key_type) & F.lit(start < now))
        .select(
            key,
            F.explode(F.sequence(first.cast("int"), last.cast("int"))).alias(
                "chunk_no"
            ),
        )
        .groupBy("chunk_no", source.key)
        .count()
        .select(
            "chunk_no",
            (chunk_start - interval_literal(overlap)).alias("extract_from"),
            F.least(chunk_start + interval, timestamp_literal(now)).alias("extract_to"),
            source.key,
            F.col("count").alias("row_count"),
        )
    )
