"""Data quality checks for constraints, unique keys and foreign keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideload.functions.keys import format_value
from tideload.insurance import (
    CLAIM_ACTIVITIES,
    CLAIMS,
    POLICIES,
    POLICY_FACT,
    POLICY_RULES,
    POLICY_SOURCE,
    POLICY_VERSIONS,
    POLICYHOLDERS,
    STAGED_KEYS,
)
from tideload.operators import bookkeeping, quality
from tideload.plans.workspace import read, create_workspace
from tideload.sources.schemas import AUDIT_LOG, CONTROL, REQUESTS
from tideload.sources.tables import ParquetTables, Table

DECLARED_LENGTHS = (
    (CONTROL, bookkeeping.CONTROL_LENGTHS),
    (REQUESTS, bookkeeping.REQUEST_LENGTHS),
    (AUDIT_LOG, bookkeeping.AUDIT_LENGTHS),
    (STAGED_KEYS, bookkeeping.STAGING_LENGTHS),
)

OVERLONG_VALUES = Table(
    "overlong_values",
    {"table_name": "string", "column_name": "string", "value": "string"},
)


def constraint_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each constraint violation in the policy versions, with the invalid value."""
    versions = read(spark, sf_dir, POLICY_VERSIONS)
    return quality.find_constraint_violations(versions, POLICY_RULES, ["version_id"])


def bookkeeping_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return constraint violations in the control table, request queue and audit log."""
    control, queue, audit = (
        read(spark, sf_dir, table) for table in (CONTROL, REQUESTS, AUDIT_LOG)
    )
    return bookkeeping.bookkeeping_violations(control, queue, audit)


def declared_length_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check the bookkeeping tables' string columns against their declared lengths.

    Values that exceed the limit are written, untruncated, to ``overlong_values``.
    """
    tables, warehouse = create_workspace(spark, sf_dir)

    def check_all_tables(
        check: Callable[[DataFrame, Mapping[str, int]], DataFrame],
    ) -> DataFrame:
        results = (
            check(tables.read(table), lengths).select(
                F.lit(table.name).alias("table_name"), "*"
            )
            for table, lengths in DECLARED_LENGTHS
        )
        return reduce(DataFrame.union, results)

    warehouse.append(OVERLONG_VALUES, check_all_tables(quality.overlong_values))
    return check_all_tables(quality.length_report)


def duplicate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate keys in policyholders, the change feed and shared staging."""
    tables = ParquetTables(spark, sf_dir)

    def find_duplicates(table: Table, df: DataFrame, *keys: str) -> DataFrame:
        formatted_keys = [
            format_value(F.col(key), table.columns[key]) for key in keys
        ] + [F.lit("")]
        return quality.find_duplicate_keys(df, keys).select(
            F.lit(table.name).alias("table_name"),
            formatted_keys[0].alias("key_1"),
            formatted_keys[1].alias("key_2"),
            "row_count",
            "distinct_rows",
        )

    # Rows with the same version_id are exact duplicates, so the other columns can be pruned.
    versions = tables.read(POLICY_VERSIONS).select(
        "policy_id", "changed_at", "version_id"
    )
    shared_staging = tables.read(STAGED_KEYS).filter("staging_kind = 'SHARED'")
    results = [
        find_duplicates(POLICYHOLDERS, tables.read(POLICYHOLDERS), "holder_id"),
        find_duplicates(POLICY_VERSIONS, versions, "policy_id", "changed_at"),
        find_duplicates(STAGED_KEYS, shared_staging, "table_source", "text_id"),
    ]
    return reduce(DataFrame.union, results)


def orphan_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find orphaned claim and policy keys in activities, claims, the fact table and staging."""
    tables = ParquetTables(spark, sf_dir)
    claims = tables.read(CLAIMS).select("claim_no")
    policies = tables.read(POLICIES).select("policy_id")

    def find_orphans(
        table: Table, key: str, parents: DataFrame, predicate: str = "true"
    ) -> DataFrame:
        orphans = quality.find_orphan_keys(
            tables.read(table).filter(predicate).select(key), parents
        )
        return orphans.select(F.lit(table.name).alias("child_table"), "*")

    results = [
        find_orphans(CLAIM_ACTIVITIES, "claim_no", claims),
        find_orphans(CLAIMS, "policy_id", policies),
        find_orphans(POLICY_FACT.table, "policy_id", policies),
        find_orphans(
            STAGED_KEYS,
            "number_id",
            policies,
            predicate=f"table_source = '{POLICY_SOURCE.name}'",
        ),
    ]
    return reduce(DataFrame.union, results)
