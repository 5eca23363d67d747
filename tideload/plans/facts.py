"""Plans for alternative fact load strategies and source-to-fact reconciliation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideload.functions.times import MICROSECOND, OVERLAP, timestamp_literal
from tideload.insurance import (
    CLAIM_FACT,
    DELTA_MAIN,
    MONTHLY_POLICY_FACT,
    PERIOD_LOAD,
    POLICIES,
    POLICY_FACT,
    POLICY_FEED,
    POLICY_LOAD,
    POLICY_PERIODS,
    POLICY_RULES,
    POLICY_SOURCE,
    POLICY_VERSIONS,
    SALES_SUMMARY,
    SIGNED_MONTH,
)
from tideload.jobs.facts import build_summary, merge_keys, merge_rows
from tideload.jobs.feed import FeedLoad
from tideload.jobs.history import HistoryLoad
from tideload.jobs.incremental import IncrementalLoad
from tideload.jobs.process import get_delta_window, find_control_row
from tideload.jobs.staging import SourceStaging
from tideload.operators import reconcile
from tideload.operators.changes import changed_keys, changed_rows
from tideload.operators.control import DELTA_CHUNK
from tideload.operators.facts import AUDIT_TIMESTAMP_COLUMNS, fact_as_of
from tideload.plans.workspace import LAST_LOAD, NOW, read, create_workspace
from tideload.sources.schemas import CONTROL, REQUESTS
from tideload.sources.tables import ParquetTables, Table

REBUILD_AS_OF = datetime(2025, 9, 6, 2)

TOUCHED_MONTHS = Table(
    "touched_months",
    {"partition": "string", "rows_updated": "bigint", "rows_inserted": "bigint"},
)


def partitioned_fact_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the nightly delta into the fact partitioned by signing month; return monthly stats."""
    tables, warehouse = create_workspace(spark, sf_dir)
    window = get_delta_window(tables.read(CONTROL), DELTA_MAIN, NOW)
    warehouse.append(MONTHLY_POLICY_FACT.table, tables.read(POLICY_FACT.table))
    delta = changed_rows(tables.read(POLICIES), POLICY_SOURCE, window)
    merge_result = merge_rows(warehouse, MONTHLY_POLICY_FACT, delta, NOW)

    partition_stats = TOUCHED_MONTHS.to_frame(
        spark, [row.asDict() for row in merge_result.partitions]
    )
    premium = F.col("premium").cast("decimal(28,2)")
    return (
        warehouse.read(MONTHLY_POLICY_FACT.table)
        .groupBy(F.expr(SIGNED_MONTH.expression).alias("partition"))
        .agg(F.count("*").alias("row_count"), F.sum(premium).alias("total"))
        .join(partition_stats, "partition", "left")
        .selectExpr(
            "partition AS signed_month",
            "row_count",
            "zeroifnull(total) AS premium_total",
            "zeroifnull(rows_updated) AS rows_updated",
            "zeroifnull(rows_inserted) AS rows_inserted",
            "rows_updated IS NOT NULL AS rewritten",
        )
    )


def validated_feed_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge new change feed commits into the policy fact, quarantining invalid rows."""
    tables, warehouse = create_workspace(spark, sf_dir, CONTROL, POLICY_FACT.table)
    FeedLoad(tables, warehouse, POLICY_FEED, POLICY_FACT, POLICY_RULES, DELTA_MAIN).run(
        NOW
    )
    return warehouse.read(POLICY_FACT.table)


def claim_fact_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recompute claims that changed or have a changed activity into a new claim fact table."""
    tables, warehouse = create_workspace(spark, sf_dir)
    window = get_delta_window(tables.read(CONTROL), DELTA_MAIN, NOW)
    delta_keys = changed_keys(tables, CLAIM_FACT.source, window).distinct()
    staged_keys = SourceStaging(warehouse, CLAIM_FACT.source, DELTA_MAIN).replace(
        delta_keys, NOW
    )
    merge_keys(tables, warehouse, CLAIM_FACT, staged_keys, NOW)
    return warehouse.read(CLAIM_FACT.table).drop(*AUDIT_TIMESTAMP_COLUMNS)


def sales_summary_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a nightly load and return the updated sales summary with count and premium deltas."""
    tables, warehouse = create_workspace(
        spark, sf_dir, CONTROL, REQUESTS, POLICY_FACT.table
    )
    build_summary(warehouse, POLICY_FACT, SALES_SUMMARY)
    before = warehouse.read(SALES_SUMMARY.table).alias("before")
    load = IncrementalLoad(
        tables, warehouse, POLICY_LOAD, DELTA_MAIN, requests_until=datetime.max
    )
    load.process.configure(DELTA_CHUNK, NOW)
    load.run(NOW)

    after = warehouse.read(SALES_SUMMARY.table).alias("after")
    join_conditions = [
        F.expr(f"after.{column} <=> before.{column}") for column in SALES_SUMMARY.group
    ]
    premium_total_sql = "CAST({}.premium_total AS DECIMAL(37,2))".format
    return after.join(before, join_conditions, "left").selectExpr(
        "after.*",
        "after.policy_count - zeroifnull(before.policy_count) AS count_change",
        f"{premium_total_sql('after')} - zeroifnull({premium_total_sql('before')}) AS premium_change",
    )


def policy_history_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each policy's premium, status and agent in three feed loads.

    The last load runs after the feed's final commit so that it picks up all remaining versions.
    """
    tables, warehouse = create_workspace(spark, sf_dir)
    (last_commit,) = (
        tables.read(POLICY_VERSIONS).agg(F.max(POLICY_FEED.committed_at)).first()
    )
    load = HistoryLoad(tables, warehouse, POLICY_PERIODS, PERIOD_LOAD)
    for run_time in (LAST_LOAD, NOW, max(NOW, last_commit or NOW) + MICROSECOND):
        load.run(run_time)
    return warehouse.read(POLICY_PERIODS.table)


def rebuild_fact_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the policy fact as of ten days ago using only the change feed."""
    tables, warehouse = create_workspace(spark, sf_dir)
    snapshot = fact_as_of(
        tables.read(POLICY_VERSIONS), POLICY_FEED, POLICY_FACT, REBUILD_AS_OF
    )
    table = Table("policy_fact_rebuilt", dict(snapshot.dtypes))
    warehouse.append(table, snapshot)
    return warehouse.read(table)


def merge_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry-run the nightly load and return the merge action for each policy. Nothing is written."""
    tables = ParquetTables(spark, sf_dir)
    return reconcile.preview_merge(
        tables.read(POLICIES),
        tables.read(POLICY_FACT.table),
        tables.read(REQUESTS),
        POLICY_FACT,
        get_delta_window(tables.read(CONTROL), DELTA_MAIN, NOW),
    )


def reconcile_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return source-to-fact mismatches; ``due`` flags policies that a later run will extract."""
    tables = ParquetTables(spark, sf_dir)
    control_row = find_control_row(tables.read(CONTROL), DELTA_MAIN)
    next_window_start = control_row.last_success_run - OVERLAP if control_row else None
    is_due = F.col("source.changed_at") >= timestamp_literal(next_window_start)
    differences = reconcile.find_fact_differences(
        tables.read(POLICIES), tables.read(POLICY_FACT.table), POLICY_FACT
    )
    return differences.select(
        "policy_id",
        "finding",
        F.col("source.premium").alias("source_premium"),
        F.col("fact.premium").alias("fact_premium"),
        is_due.eqNullSafe(True).alias("due"),
    )


def reconcile_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare source and fact policy counts and premium totals by signing month and product."""
    group_exprs = {
        "signed_month": F.trunc(F.col("signed_at").cast("date"), "month"),
        "product_code": F.col("product_code"),
    }
    source = read(spark, sf_dir, POLICIES)
    fact = read(spark, sf_dir, POLICY_FACT.table)
    return reconcile.compute_control_totals(source, fact, group_exprs, "premium")
