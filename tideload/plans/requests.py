"""Plans that enqueue, complete and report on reload requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideload.insurance import CLAIMS, NIGHTLY_LOAD, POLICY_LOAD, POLICY_SOURCE
from tideload.jobs.requests import RequestQueue
from tideload.operators import requests
from tideload.plans.workspace import NOW, OPERATOR_USER, create_workspace
from tideload.sources.schemas import REQUESTS
from tideload.sources.tables import ParquetTables

OPEN_CLAIM_STATUSES = ("OPEN", "REOPENED")


def enqueue_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enqueue a reload request for every policy with an open claim and return the queue.

    Requests for policies already in the queue are rejected and written to the rejected
    requests table.
    """
    tables, warehouse = create_workspace(spark, sf_dir, REQUESTS)
    open_claims = tables.read(CLAIMS).filter(
        F.col("claim_status").isin(*OPEN_CLAIM_STATUSES)
    )
    queue = RequestQueue(warehouse)
    queue.enqueue(open_claims.select("policy_id"), POLICY_SOURCE, NOW, OPERATOR_USER)
    return queue.read()


def complete_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each request's status after closing one batch, the three nightly batches, or all.

    Only the result of closing the nightly batches is written to the queue.
    """
    _, warehouse = create_workspace(spark, sf_dir, REQUESTS)
    queue = RequestQueue(warehouse)
    initial_requests = queue.read()
    queue.complete(NIGHTLY_LOAD.batches)
    return initial_requests.select(
        "table_source",
        "record_id",
        "batch_name",
        requests.status_after_close(POLICY_LOAD.batches).alias("status_one_batch"),
        requests.status_after_close(NIGHTLY_LOAD.batches).alias(
            "status_listed_batches"
        ),
        requests.status_after_close().alias("status_all"),
    )


def complete_served_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Complete only the requests that the nightly extraction can serve and return the queue."""
    tables, warehouse = create_workspace(spark, sf_dir, REQUESTS)
    queue = RequestQueue(warehouse)
    queue.complete_served(
        requests.get_servable_keys(queue.read(), tables, NIGHTLY_LOAD.sources), NOW
    )
    return queue.read()


def request_backlog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize pending requests by batch, source and whether the nightly load can serve them."""
    tables = ParquetTables(spark, sf_dir)
    return requests.summarize_request_backlog(
        tables.read(REQUESTS), tables, NIGHTLY_LOAD.sources
    )
