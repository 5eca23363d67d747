"""Manage the persistent queue of reload requests."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tideload.operators import requests as operators
from tideload.session import run_concurrently
from tideload.sources.logs import append_log_rows
from tideload.sources.schemas import REJECTED_REQUESTS, REQUEST_LOG, REQUESTS
from tideload.sources.tables import Source
from tideload.sources.warehouse import Warehouse


@dataclass(frozen=True)
class EnqueueResult:
    """The accepted requests, and those rejected because their key was already queued."""

    accepted: DataFrame
    rejected: DataFrame


class RequestQueue:
    """A warehouse's reload queue, which holds at most one request per source and key."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def read(self) -> DataFrame:
        return self.warehouse.read(REQUESTS)

    def enqueue(
        self, keys_df: DataFrame, source: Source, now: datetime, user: str
    ) -> EnqueueResult:
        """Enqueue reload requests for the keys in a single-column DataFrame."""
        return self.submit(operators.build_pending_requests(keys_df, source, now, user))

    def submit(self, requests_df: DataFrame) -> EnqueueResult:
        """Append request rows, at most one per key, writing rejected ones to ``REJECTED_REQUESTS``.

        Accepted requests are then logged to ``REQUEST_LOG``. If logging fails, they remain queued
        for the next run.
        """
        warehouse = self.warehouse

        def try_commit() -> EnqueueResult:
            queue = warehouse.snapshot(REQUESTS)
            accepted_df, rejected_df = operators.split_requests(requests_df, queue.rows)
            pending_writes = run_concurrently(
                warehouse.spark,
                lambda: queue.draft_extend(accepted_df),
                lambda: warehouse.draft_append(REJECTED_REQUESTS, rejected_df),
            )
            warehouse.publish(*pending_writes)
            return EnqueueResult(
                *(
                    warehouse.read_folders(REQUESTS, write.added)
                    for write in pending_writes
                )
            )

        result = warehouse.taking_turns(try_commit)
        append_log_rows(warehouse, REQUEST_LOG, result.accepted)
        return result

    def complete(self, batches: Sequence[str] | None = None) -> None:
        """Complete all pending requests for the given batches, or for all batches by default."""
        self.warehouse.rewrite(
            REQUESTS, lambda df: operators.complete_requests(df, batches)
        )

    def complete_served(self, served_df: DataFrame, extracted_at: datetime) -> None:
        """Complete only requests made by ``extracted_at`` for the routed keys in ``served_df``."""
        self.warehouse.rewrite(
            REQUESTS, lambda df: operators.complete_served(df, served_df, extracted_at)
        )
