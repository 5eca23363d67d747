"""Plans that check whether the window overlap covers late commits in the policy feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideload.insurance import DELTA_MAIN, POLICY_FEED, POLICY_SOURCE, POLICY_VERSIONS
from tideload.jobs.requests import RequestQueue
from tideload.operators import lateness
from tideload.operators.joins import store
from tideload.operators.runs import is_extraction_event
from tideload.plans.workspace import NOW, OPERATOR_USER, read, create_workspace
from tideload.sources.schemas import AUDIT_LOG, REQUESTS, extract_step_name

CANDIDATE_OVERLAP_MINUTES = (0, 5, 15, 60, 240, 1440)


def missed_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return late-arriving policy versions that the nightly extractions missed."""
    extractions = read(spark, sf_dir, AUDIT_LOG).filter(
        is_extraction_event()
        & (F.col("process_name") == DELTA_MAIN)
        & (F.col("step_name") == extract_step_name(POLICY_SOURCE))
    )
    return lateness.find_missed_changes(
        read(spark, sf_dir, POLICY_VERSIONS), POLICY_FEED, extractions
    )


def reload_missed_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Queue a reload for each policy with a missed change not superseded by an extracted one.

    Return one row per policy; ``queued`` is false if a request for it was already in the queue.
    """
    _, warehouse = create_workspace(spark, sf_dir, REQUESTS)
    stale_keys = store(
        missed_changes(spark, sf_dir).filter("NOT healed").select("policy_id")
    ).rows
    enqueue_result = RequestQueue(warehouse).enqueue(
        stale_keys, POLICY_SOURCE, NOW, OPERATOR_USER
    )
    accepted = enqueue_result.accepted.selectExpr(
        "record_id AS policy_id", "true AS queued"
    )
    return accepted.union(enqueue_result.rejected.selectExpr("record_id", "false"))


def overlap_sizing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the versions that nightly runs would miss or read twice for each candidate overlap."""
    versions = read(spark, sf_dir, POLICY_VERSIONS)
    return lateness.overlap_sizing(
        versions, POLICY_FEED, NOW.time(), CANDIDATE_OVERLAP_MINUTES
    )


def approx_commit_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate commit lag, grouped by the hour of day of the change."""
    return lateness.commit_lag_by_hour(
        read(spark, sf_dir, POLICY_VERSIONS), POLICY_FEED
    )
