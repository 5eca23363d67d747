"""Plans that run each streaming job until all available input is processed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideload.insurance import (
    ACTIVITIES_BY_CLAIM_SOURCE,
    ACTIVITY_MATCH,
    CLAIM_ACTIVITIES,
    CLAIM_SOURCE,
    CLAIMS,
    COMPLETIONS,
    MART_READINESS,
    POLICY_FACT,
    POLICY_FEED,
    POLICY_VERSIONS,
)
from tideload.plans.workspace import NOW, create_archive, create_workspace
from tideload.sources.schemas import AUDIT_LOG, CONTROL, REQUESTS
from tideload.sources.tables import ParquetTables
from tideload.streaming import deadlines, facts, monitoring, parents, staging
from tideload.streaming.sinks import write_stream_to_archive

FIRST_VERDICT_DAY = date(2025, 8, 27)


def stream_changed_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage each distinct policy key and change time that arrived within the overlap window."""
    tables, warehouse = create_workspace(spark, sf_dir)
    staging.stage_changes(
        tables.stream(POLICY_VERSIONS), warehouse, POLICY_FEED
    ).awaitTermination()
    return warehouse.read(staging.change_staging_table(POLICY_FEED))


def stream_child_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the activity count and latest activity change time per referenced claim number."""
    tables, warehouse = create_workspace(spark, sf_dir)
    activities = tables.stream(CLAIM_ACTIVITIES)
    staging.stage_parents(
        activities, tables, warehouse, CLAIM_SOURCE, ACTIVITIES_BY_CLAIM_SOURCE
    ).awaitTermination()
    return warehouse.read(staging.parent_staging_table(CLAIM_SOURCE))


def stream_late_parents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each activity with its parent claim's policy ID, regardless of arrival order."""
    tables, warehouse = create_workspace(spark, sf_dir)
    activities = tables.stream(CLAIM_ACTIVITIES)
    claims = tables.stream(CLAIMS)
    parents.match_parents(
        activities, claims, warehouse, ACTIVITY_MATCH
    ).awaitTermination()
    return warehouse.read(ACTIVITY_MATCH.matches)


def stream_fact_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the full change feed and return each policy fact row with its latest change time."""
    tables, warehouse = create_workspace(spark, sf_dir)
    fact_table = facts.versioned_fact_table(POLICY_FACT)
    warehouse.attach(fact_table, tables.path(POLICY_FACT.table))
    versions = tables.stream(POLICY_VERSIONS)
    facts.follow_feed(versions, warehouse, POLICY_FEED, POLICY_FACT).awaitTermination()
    return warehouse.read(fact_table).selectExpr(
        POLICY_FACT.key, *POLICY_FACT.attributes, "last_changed_at AS changed_at"
    )


def stream_reload_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Process pending policy requests on arrival and return each outcome with its fact row."""
    tables, warehouse = create_workspace(spark, sf_dir, POLICY_FACT.table)
    requests = tables.stream(REQUESTS)
    facts.serve_requests(
        requests, tables, warehouse, POLICY_FACT, lambda: NOW
    ).awaitTermination()
    return (
        warehouse.read(facts.HANDLED_REQUESTS)
        .selectExpr("record_id AS policy_id", "outcome")
        .join(warehouse.read(POLICY_FACT.table), "policy_id", "left")
        .select("policy_id", "outcome", *POLICY_FACT.attributes)
    )


def stream_readiness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track completions and return the stored readiness flag per waiting process and day."""
    tables, warehouse = create_workspace(spark, sf_dir)
    completions = tables.stream(COMPLETIONS)
    monitoring.track_readiness(
        completions, warehouse, MART_READINESS
    ).awaitTermination()
    return warehouse.read(monitoring.READINESS_FLAGS)


def stream_day_deadlines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate readiness per known process and elapsed day, including days without events."""
    tables, warehouse = create_workspace(spark, sf_dir)
    completions = tables.stream(COMPLETIONS)
    processes = tables.read(CONTROL).select("process_name")
    deadlines.evaluate_daily_readiness(
        completions, processes, warehouse, MART_READINESS, FIRST_VERDICT_DAY
    ).awaitTermination()
    return warehouse.read(deadlines.DAILY_READINESS_RESULTS)


def stream_run_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each process's current status: latest step, last run close time and failures."""
    tables, warehouse = create_workspace(spark, sf_dir)
    monitoring.track_processes(tables.stream(AUDIT_LOG), warehouse).awaitTermination()
    return warehouse.read(monitoring.PROCESS_STATUS)


def stream_archive_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream completions to the archive, then read it back and summarize each daily partition."""
    archive = create_archive(spark, COMPLETIONS, "finished_at")
    completions = ParquetTables(spark, sf_dir).stream(COMPLETIONS)
    write_stream_to_archive(completions, archive, COMPLETIONS.name).awaitTermination()
    return (
        archive.read()
        .groupBy("folder_day")
        .agg(
            F.count("*").alias("row_count"),
            F.min("finished_at").alias("first_finished_at"),
            F.max("finished_at").alias("last_finished_at"),
        )
    )
