"""Append loads of customers, products and orders."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideload.insurance import (
    APPEND_TARGETS,
    CUSTOMER_TARGET,
    ORDER_TARGET,
    PRODUCT_TARGET,
)
from tideload.jobs.append import AppendLoader, AppendTarget
from tideload.operators.quality import not_null
from tideload.plans.workspace import create_workspace
from tideload.sources.files import Folder
from tideload.sources.warehouse import Warehouse

STARTED_AT = datetime(2025, 9, 16, 2, 0, 0, 123456)


def append_load_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all targets, provided that all their sources exist, and return the load log."""
    tables, warehouse = create_workspace(spark, sf_dir)

    def sources_exist() -> bool:
        return all(
            Folder(spark, tables.path(target.source)).exists()
            for target in APPEND_TARGETS
        )

    loader = AppendLoader(tables, warehouse, APPEND_TARGETS)
    return (
        loader.run(precondition=sources_exist, started_at=STARTED_AT)
        .read()
        .drop("logged_at")
    )


def append_load_selected(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the load logs of three calls: a valid target, an unknown one and a failed precondition.

    ``stored_rows`` is the row count across all targets after each call; only the first adds rows.
    """
    tables, warehouse = create_workspace(spark, sf_dir)
    loader = AppendLoader(tables, warehouse, APPEND_TARGETS)
    calls = [("Target_Products", None), ("target_tariffs", None), (None, lambda: False)]
    log_dfs, snapshot_dfs = [], []
    for call_no, (target_name, precondition) in enumerate(calls, start=1):
        started_at = STARTED_AT + timedelta(minutes=call_no)
        log = loader.run(target_name, precondition=precondition, started_at=started_at)
        log_dfs.append(log.read().withColumn("call_no", F.lit(call_no)))
        snapshot_dfs.append(
            _read_stored_row_targets(warehouse).select(F.lit(call_no).alias("call_no"))
        )
    row_counts_df = reduce(DataFrame.union, snapshot_dfs).groupBy("call_no").count()
    return (
        reduce(DataFrame.union, log_dfs)
        .join(row_counts_df, "call_no", "left")
        .withColumn("stored_rows", F.zeroifnull("count"))
        .select(
            "call_no", "seq", "target_table", "status", "rows_affected", "stored_rows"
        )
    )


def append_load_failed_target(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each target with a not-null rule on its first column and return the outcomes.

    A single null fails that target's entire load.
    """
    tables, warehouse = create_workspace(spark, sf_dir)
    strict_targets = [
        replace(
            target, rules=(not_null("key_not_null", next(iter(target.table.columns))),)
        )
        for target in APPEND_TARGETS
    ]
    log_df = (
        AppendLoader(tables, warehouse, strict_targets)
        .run(started_at=STARTED_AT)
        .read()
    )
    return (
        log_df.filter(
            F.col("target_table").isin([target.name for target in strict_targets])
        )
        .join(
            _read_stored_row_targets(warehouse).groupBy("target_table").count(),
            "target_table",
            "left",
        )
        .withColumn("stored_rows", F.zeroifnull("count"))
        .select("target_table", "status", "rows_affected", "stored_rows", "message")
    )


def append_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the customer target after one load, with first name and surname concatenated."""
    return _load_and_read_target(spark, sf_dir, CUSTOMER_TARGET, runs=1)


def append_products_rerun(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the product target after two loads; the rerun duplicates every product."""
    return _load_and_read_target(spark, sf_dir, PRODUCT_TARGET, runs=2)


def append_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the order target after one load."""
    return _load_and_read_target(spark, sf_dir, ORDER_TARGET, runs=1)


def _load_and_read_target(
    spark: SparkSession, sf_dir: str, target: AppendTarget, runs: int
) -> DataFrame:
    tables, warehouse = create_workspace(spark, sf_dir)
    loader = AppendLoader(tables, warehouse, APPEND_TARGETS)
    for _ in range(runs):
        loader.run(target.name).raise_failures()
    return warehouse.read(target.table)


def _read_stored_row_targets(warehouse: Warehouse) -> DataFrame:
    """Return the target table name for every row currently stored in the append targets."""
    target_dfs = (
        warehouse.read(target.table).select(F.lit(target.name).alias("target_table"))
        for target in APPEND_TARGETS
    )
    return reduce(DataFrame.union, target_dfs)
