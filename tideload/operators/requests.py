"""Operations on the reload request queue, which holds one request per key to reload."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideload.functions.times import timestamp_literal
from tideload.operators.changes import requested_keys
from tideload.sources.schemas import COMPLETED, PENDING
from tideload.sources.tables import Source, TableReader

REQUEST_KEY = ["table_source", "record_id"]
ROUTING_COLUMNS = ["batch_name", *REQUEST_KEY]


def route_keys(keys_df: DataFrame, source: Source) -> DataFrame:
    """Add the source and batch names to a single-column DataFrame of keys."""
    return keys_df.toDF("record_id").select(
        F.lit(source.batch).cast("string").alias("batch_name"),
        F.lit(source.name).alias("table_source"),
        "record_id",
    )


def build_pending_requests(
    keys_df: DataFrame, source: Source, now: datetime, user: str
) -> DataFrame:
    """Build one pending request per distinct non-null key in a single-column DataFrame."""
    defaults = {
        "status": F.lit(PENDING),
        "requested_by": F.lit(user),
        "requested_at": timestamp_literal(now),
    }
    return route_keys(keys_df.dropna().distinct(), source).withColumns(defaults)


def split_requests(
    requests_df: DataFrame, queue_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split requests into new ones and duplicates of keys already queued in any batch or status."""
    accepted_df = requests_df.join(queue_df, REQUEST_KEY, "left_anti")
    return accepted_df, requests_df.join(queue_df, REQUEST_KEY, "left_semi")


def get_requests_as_of(queue_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the requests made at or before ``as_of``."""
    return queue_df.filter(F.col("requested_at") <= timestamp_literal(as_of))


def status_after_close(batches: Sequence[str] | None = None) -> Column:
    """Return a request's status after the given batches (all by default) have closed."""
    return _mark_completed_if(
        F.lit(True) if batches is None else F.col("batch_name").isin(*batches)
    )


def complete_requests(
    queue_df: DataFrame, batches: Sequence[str] | None = None
) -> DataFrame:
    """Complete every pending request in the given batches (all by default), served or not."""
    return queue_df.withColumn("status", status_after_close(batches))


def complete_served(
    queue_df: DataFrame, served_df: DataFrame, extracted_at: datetime
) -> DataFrame:
    """Complete only the pending requests that were served and made at or before ``extracted_at``.

    ``served_df`` must be unique on ``ROUTING_COLUMNS``.
    """
    joined_df = queue_df.join(
        served_df.withColumn("served", F.lit(True)), ROUTING_COLUMNS, "left"
    )
    is_within_cutoff = F.col("requested_at") <= timestamp_literal(extracted_at)
    updated_df = joined_df.withColumn(
        "status", _mark_completed_if(F.col("served") & is_within_cutoff)
    )
    return updated_df.select(*queue_df.columns)


def get_servable_keys(
    queue_df: DataFrame, reader: TableReader, sources: Sequence[Source]
) -> DataFrame:
    """Return the routed keys of pending requests with the correct batch and an existing row."""
    key_dfs = (
        route_keys(requested_keys(reader.read(source.table), source, queue_df), source)
        for source in sources
    )
    return reduce(DataFrame.unionByName, key_dfs)


def summarize_request_backlog(
    queue_df: DataFrame, reader: TableReader, sources: Sequence[Source]
) -> DataFrame:
    """Count pending requests by batch, source and whether a run can serve them.

    ``lost_at_close`` flags requests that would be completed unserved when their batch closes.
    """
    batch_name = F.col("batch_name")
    source_name = F.col("table_source")
    batch_by_source = F.create_map(
        *(F.lit(name) for source in sources for name in (source.name, source.batch))
    )
    verdict = (
        F.when(~source_name.isin([source.name for source in sources]), "UNKNOWN_SOURCE")
        .when(
            ~batch_name.eqNullSafe(F.try_element_at(batch_by_source, source_name)),
            "WRONG_BATCH",
        )
        .when(F.col("servable").isNull(), "NO_ROW")
        .otherwise("SERVABLE")
    )
    servable_df = get_servable_keys(queue_df, reader, sources).withColumn(
        "servable", F.lit(True)
    )
    is_known_batch = batch_name.isin(
        [source.batch for source in sources if source.batch]
    )
    return (
        queue_df.filter(F.col("status") == PENDING)
        .join(servable_df, ROUTING_COLUMNS, "left")
        .groupBy("batch_name", "table_source", verdict.alias("verdict"))
        .agg(
            F.count("*").alias("request_count"),
            F.min("requested_at").alias("oldest_request"),
        )
        .withColumn("lost_at_close", (F.col("verdict") != "SERVABLE") & is_known_batch)
    )


def _mark_completed_if(condition: Column) -> Column:
    status = F.col("status")
    return F.when((status == PENDING) & condition, COMPLETED).otherwise(status)
