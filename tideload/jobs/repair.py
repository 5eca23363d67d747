"""Repair a fact table that has drifted from its source, using the standard reload queue."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tideload.jobs.incremental import IncrementalLoad
from tideload.jobs.requests import RequestQueue
from tideload.operators.facts import Fact
from tideload.operators.joins import prefilter_by_keys, store
from tideload.operators.reconcile import find_missing_or_stale_keys


def repair_by_reload(
    load: IncrementalLoad, fact: Fact, now: datetime, user: str
) -> DataFrame:
    """Request a reload of every missing or stale row, run the load, and reconcile the fact again.

    Returns one row per missing or stale key, with ``queued`` (false if the key was already in the
    queue), ``repaired``, and the fact row's attributes after the reload.
    """
    source_df = load.tables.read(fact.source.table)
    key = fact.key
    drifted_keys = store(
        find_missing_or_stale_keys(source_df, load.warehouse.read(fact.table), fact)
    )
    queued_df = (
        RequestQueue(load.warehouse)
        .enqueue(drifted_keys.rows, fact.source, now, user)
        .accepted
    )
    load.run(now)

    reloaded_df = prefilter_by_keys(load.warehouse.read(fact.table), drifted_keys)
    unrepaired_df = find_missing_or_stale_keys(
        prefilter_by_keys(source_df, drifted_keys), reloaded_df, fact
    )
    return (
        drifted_keys.rows.join(
            queued_df.selectExpr(f"record_id AS {key}", "true AS _queued"), key, "left"
        )
        .join(unrepaired_df.selectExpr(key, "true AS _broken"), key, "left")
        .join(reloaded_df, key, "left")
        .selectExpr(
            key,
            "_queued IS NOT NULL AS queued",
            "_broken IS NULL AS repaired",
            *fact.attributes,
        )
    )
