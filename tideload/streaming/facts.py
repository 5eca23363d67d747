"""Streaming fact table upserts from a change feed or from reload requests."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tideload.jobs.facts import prepare_merge
from tideload.operators.changes import pending_requests
from tideload.operators.facts import ChangeFeed, Fact, collapse_versions, staged_rows
from tideload.operators.joins import SizedFrame, prefilter_by_keys, store
from tideload.operators.requests import REQUEST_KEY, complete_served, route_keys
from tideload.session import run_concurrently
from tideload.sources.schemas import COMPLETED, REQUESTS, name_partition
from tideload.sources.tables import Table, TableReader
from tideload.sources.warehouse import PendingWrite, Warehouse
from tideload.streaming.sinks import (
    UNTIL_CAUGHT_UP,
    Trigger,
    merge_batch,
    write_stream_to_warehouse,
    update_if,
)

HANDLED_REQUESTS = Table("handled_requests", {**REQUESTS.columns, "outcome": "string"})

_FIRST_VERSION_COLUMNS = ["first_changed_at", "first_version"]
_LAST_VERSION_COLUMNS = ["last_changed_at", "last_version"]


def versioned_fact_table(fact: Fact) -> Table:
    """Define a fact table that tracks which versions its column values came from.

    The files of an unversioned fact table can be attached as its initial state.
    """
    columns = {name: fact.table.columns[name] for name in (fact.key, *fact.attributes)}
    version_columns = dict(
        zip(
            _FIRST_VERSION_COLUMNS + _LAST_VERSION_COLUMNS,
            ["timestamp_ntz", "bigint"] * 2,
        )
    )
    return replace(
        fact.table,
        name=f"{fact.table.name}_versioned",
        columns=columns | version_columns,
    )


def follow_feed(
    versions: DataFrame,
    warehouse: Warehouse,
    feed: ChangeFeed,
    fact: Fact,
    trigger: Trigger = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Upsert change feed versions, which may arrive out of order.

    An older version never overwrites the updatable columns. It does set the frozen columns if it
    is the key's earliest version, unless the row was in the fact table before the stream started.
    """
    table = versioned_fact_table(fact)

    def build_comparison(columns: list[str], operator: str) -> str:
        new, old = (
            ", ".join(f"{alias}.{name}" for name in columns) for alias in ("new", "old")
        )
        return f"({new}) {operator} ({old})"

    is_newer = (
        f"old.last_version IS NULL OR {build_comparison(_LAST_VERSION_COLUMNS, '>')}"
    )
    is_older = f"old.first_version IS NOT NULL AND {build_comparison(_FIRST_VERSION_COLUMNS, '<')}"
    on_match = update_if(
        is_newer, [*fact.updatable, *_LAST_VERSION_COLUMNS]
    ) | update_if(is_older, [*fact.frozen, *_FIRST_VERSION_COLUMNS])

    def prepare_writes(batch_df: DataFrame) -> list[PendingWrite]:
        collapsed_df = collapse_versions(batch_df, feed, fact)
        return [merge_batch(warehouse, table, collapsed_df, [fact.key], on_match)]

    valid_df = feed.usable(versions).select(feed.key, *feed.order, *fact.attributes)
    return write_stream_to_warehouse(
        valid_df, warehouse, table.name, prepare_writes, trigger
    )


def serve_requests(
    requests: DataFrame,
    tables: TableReader,
    warehouse: Warehouse,
    fact: Fact,
    clock: Callable[[], datetime] = datetime.now,
    trigger: Trigger = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Reload each requested key as its request arrives.

    The request is recorded in ``HANDLED_REQUESTS``: COMPLETED with outcome UPDATED or INSERTED, or
    still PENDING with outcome NOT_FOUND. As in the queue, each key is handled once. A fulfilled
    request in the warehouse's queue is completed there too, so the next run does not reload it.
    """

    def prepare_writes(batch_df: DataFrame) -> list[PendingWrite]:
        handled_snapshot = warehouse.snapshot(HANDLED_REQUESTS)
        incoming_df = batch_df.dropDuplicates(REQUEST_KEY).selectExpr(
            "*", f"record_id AS {fact.key}"
        )
        new_requests = store(incoming_df)
        if handled_snapshot.folders:
            handled_df = prefilter_by_keys(
                handled_snapshot.rows, new_requests.select(*REQUEST_KEY)
            )
            new_requests = store(
                new_requests.rows.join(handled_df, REQUEST_KEY, "left_anti")
            )
        keys = new_requests.select(fact.key)

        existing_df = prefilter_by_keys(
            warehouse.snapshot(fact.table).rows_near(keys.rows), keys
        )
        delta = store(staged_rows(tables, fact, keys))
        outcomes_df = (
            new_requests.rows.join(
                delta.rows.selectExpr(fact.key, "true AS found"), fact.key, "left"
            )
            .join(existing_df.selectExpr(fact.key, "true AS known"), fact.key, "left")
            .selectExpr(
                "* EXCEPT (status)",
                f"if(found, '{COMPLETED}', status) AS status",
                "if(found, if(known, 'UPDATED', 'INSERTED'), 'NOT_FOUND') AS outcome",
            )
        )
        fact_merge, *request_writes = run_concurrently(
            warehouse.spark,
            lambda: prepare_merge(warehouse, fact, delta, clock()),
            lambda: handled_snapshot.draft_extend(outcomes_df),
            lambda: prepare_queue_update(delta),
        )
        return [*fact_merge.drafts, *request_writes]

    def prepare_queue_update(delta: SizedFrame) -> PendingWrite:
        queue = warehouse.snapshot(REQUESTS).partitions(
            [name_partition(fact.source.batch)]
        )
        if not queue.folders or not delta.count:
            return PendingWrite(REQUESTS.name)
        fulfilled_df = route_keys(delta.rows.select(fact.key), fact.source)
        return queue.draft_replace(
            complete_served(queue.rows, fulfilled_df, datetime.max)
        )

    stream_name = f"{HANDLED_REQUESTS.name}_{fact.table.name}"
    pending_df = pending_requests(requests, fact.source)
    return write_stream_to_warehouse(
        pending_df, warehouse, stream_name, prepare_writes, trigger
    )
