"""Streaming jobs that monitor process readiness and failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tideload.operators.readiness import (
    LATEST_FINISH_COLUMNS,
    PROCESS_DAY_KEY,
    ReadinessRule,
    compute_daily_readiness,
    flag,
)
from tideload.operators.runs import process_status
from tideload.sources.tables import Clustering, Partitioning, Table
from tideload.sources.warehouse import PendingWrite, Warehouse
from tideload.streaming.sinks import (
    UNTIL_CAUGHT_UP,
    Trigger,
    merge_batch,
    update_to_greatest,
    write_stream_to_warehouse,
    taken,
)

READINESS_FLAGS = Table(
    "readiness_flags",
    {
        "waiting_process": "string",
        "finish_day": "date",
        "last_required": "timestamp_ntz",
        "last_trigger": "timestamp_ntz",
        "last_consumer": "timestamp_ntz",
        "flag": "string",
    },
    Partitioning("day", "CAST(finish_day AS STRING)"),
)

PROCESS_STATUS = Table(
    "process_status",
    {
        "process_name": "string",
        "last_log_id": "bigint",
        "last_step": "string",
        "last_status": "string",
        "last_seen_at": "timestamp_ntz",
        "last_closed_at": "timestamp_ntz",
        "failures": "bigint",
        "failing": "boolean",
    },
    clustering=Clustering("process_name"),
)


def track_readiness(
    completions: DataFrame,
    warehouse: Warehouse,
    rule: ReadinessRule,
    trigger: Trigger = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Maintain ``READINESS_FLAGS``. Each batch rewrites only the day partitions it has rows for."""

    def with_flag(df: DataFrame) -> DataFrame:
        return df.withColumn("flag", flag())

    def prepare_writes(batch_df: DataFrame) -> list[PendingWrite]:
        readiness_df = compute_daily_readiness(batch_df, rule)
        on_match = update_to_greatest(LATEST_FINISH_COLUMNS)
        return [
            merge_batch(
                warehouse,
                READINESS_FLAGS,
                readiness_df,
                PROCESS_DAY_KEY,
                on_match,
                with_flag,
            )
        ]

    return write_stream_to_warehouse(
        completions, warehouse, READINESS_FLAGS.name, prepare_writes, trigger
    )


def track_processes(
    audit: DataFrame, warehouse: Warehouse, trigger: Trigger = UNTIL_CAUGHT_UP
) -> StreamingQuery:
    """Maintain ``PROCESS_STATUS``. Each batch upserts the processes with new audit records."""
    table = PROCESS_STATUS

    def prepare_writes(batch_df: DataFrame) -> list[PendingWrite]:
        return [
            merge_batch(
                warehouse, table, batch_df, ["process_name"], taken(table.columns)
            )
        ]

    return write_stream_to_warehouse(
        process_status(audit), warehouse, table.name, prepare_writes, trigger
    )
