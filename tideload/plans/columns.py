"""Column metadata from the data dictionary, and exact and approximate column statistics."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideload.functions.times import timestamp_literal
from tideload.insurance import (
    CLAIM_ACTIVITIES,
    CLAIMS,
    DICTIONARY,
    MONTHLY_VERSIONS,
    POLICY_HISTORY,
    POLICY_VERSIONS,
)
from tideload.jobs.statistics import StoredStatistics
from tideload.operators import dictionary, profile, sketches
from tideload.plans.workspace import (
    HISTORY_START,
    LAST_LOAD,
    NOW,
    read,
    create_workspace,
)
from tideload.sources.tables import ParquetTables, Table

CANDIDATE_CHUNK_DAYS = (7, 30, 180)


def column_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every catalogued column with its key position, index positions and stored statistics."""
    return dictionary.describe_columns(read(spark, sf_dir, DICTIONARY))


def primary_key_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the columns of every catalogued primary key with their ordinal positions."""
    return dictionary.primary_key_columns(read(spark, sf_dir, DICTIONARY))


def index_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every indexed column with its position in each of its indexes."""
    return dictionary.index_positions(read(spark, sf_dir, DICTIONARY))


def staging_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which catalogued tables support incremental extraction, and their staging key types."""
    return dictionary.staging_routes(read(spark, sf_dir, DICTIONARY))


def profile_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact statistics for every column of the change feed and the claims table."""
    tables = ParquetTables(spark, sf_dir)
    return _union_table_reports(
        tables, profile.profile_columns, POLICY_VERSIONS, CLAIMS
    )


def column_histograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact histograms of the change feed's premium, agent, product and status columns."""
    columns = ["premium", "agent_id", "product_code", "policy_status"]
    return profile.compute_column_histograms(
        read(spark, sf_dir, POLICY_VERSIONS), columns
    )


def refresh_stored_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the change feed's monthly and overall statistics after an append and a refresh.

    The refresh reads only the appended rows; ``refreshed`` flags the scopes that received any.
    """
    tables, warehouse = create_workspace(spark, sf_dir)
    statistics = StoredStatistics(warehouse, MONTHLY_VERSIONS, histograms=["premium"])
    versions_df = tables.read(POLICY_VERSIONS)
    is_initial_batch = F.col("committed_at") < timestamp_literal(LAST_LOAD)
    for refresh_time, batch_filter in (
        (LAST_LOAD, is_initial_batch),
        (NOW, ~is_initial_batch),
    ):
        warehouse.append(MONTHLY_VERSIONS, versions_df.filter(batch_filter))
        statistics.refresh(refresh_time)
    is_refreshed = (
        F.col("gathered_at").eqNullSafe(timestamp_literal(NOW)).alias("refreshed")
    )
    return statistics.read("premium").select(
        "scope",
        "column_name",
        is_refreshed,
        "num_rows",
        "num_nulls",
        "approx_distinct",
        "endpoints",
    )


def approx_profile_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct counts for every column of the two largest tables."""
    tables = ParquetTables(spark, sf_dir)
    return _union_table_reports(
        tables, sketches.approx_profile, POLICY_VERSIONS, CLAIM_ACTIVITIES
    )


def approx_height_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate equi-height histogram bounds for premium and change time.

    The time bounds split the change feed into evenly sized chunks.
    """
    versions_df = read(spark, sf_dir, POLICY_VERSIONS)
    bounds_df = sketches.approx_height_histogram(versions_df, ["premium", "changed_at"])
    return bounds_df.toDF("bucket_no", "premium_endpoint", "time_endpoint")


def approx_frequent_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the policies, agents and claims that each account for 1% or more of a large table."""
    versions_df = read(spark, sf_dir, POLICY_VERSIONS)
    activities_df = read(spark, sf_dir, CLAIM_ACTIVITIES)
    frequent_version_keys_df = sketches.approx_frequent_values(
        versions_df, ["policy_id", "agent_id"]
    )
    return frequent_version_keys_df.union(
        sketches.approx_frequent_values(activities_df, ["claim_no"])
    )


def approx_keys_per_chunk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate how many policies each backfill chunk would stage, for three chunk sizes."""
    versions_df = read(spark, sf_dir, POLICY_VERSIONS)
    return sketches.approx_keys_per_chunk(
        versions_df, POLICY_HISTORY, HISTORY_START, NOW, CANDIDATE_CHUNK_DAYS
    )


def _union_table_reports(
    tables: ParquetTables,
    build_report: Callable[[DataFrame], DataFrame],
    *report_tables: Table,
) -> DataFrame:
    report_dfs = (
        build_report(tables.read(table)).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in report_tables
    )
    return reduce(DataFrame.union, report_dfs)
