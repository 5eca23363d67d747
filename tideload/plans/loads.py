"""Plans for each run mode and individual step of the incremental policy fact load."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideload.insurance import (
    CLAIMS,
    DELTA_MAIN,
    HISTORY_LOAD,
    NIGHTLY_LOAD,
    POLICIES,
    POLICY_FACT,
    POLICY_LOAD,
    POLICY_SOURCE,
    WEEKLY_CATCHUP,
)
from tideload.jobs.incremental import IncrementalLoad, run_batches
from tideload.jobs.process import Process
from tideload.jobs.repair import repair_by_reload
from tideload.jobs.staging import SourceStaging
from tideload.operators.control import DELTA_CHUNK, SEEDED_CHUNK
from tideload.operators.facts import merge_outcomes
from tideload.plans.workspace import (
    NEXT_MORNING,
    NOW,
    OPERATOR_USER,
    read_existing_staging,
    restore_source_staging,
    create_full_queue_load,
    create_workspace,
)
from tideload.session import map_concurrently, run_concurrently
from tideload.sources.schemas import CONTROL, REQUESTS
from tideload.sources.tables import Table
from tideload.sources.warehouse import Warehouse

NIGHTLY_RUN_TIMES = [NOW + timedelta(days=days) for days in (-2, -1, 0, 1)]

BACKFILL_CHUNK_DAYS = 180

BACKFILL_REPORT = Table(
    "backfill_report",
    {
        "run_no": "int",
        "extract_from": "timestamp_ntz",
        "extract_to": "timestamp_ntz",
        "rows_inserted": "bigint",
        "rows_updated": "bigint",
        "fact_rows": "bigint",
        "fact_premium": "decimal(38,2)",
    },
)


def incremental_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the nightly load for all three batches and return the updated policy fact."""
    tables, warehouse = create_workspace(
        spark, sf_dir, CONTROL, REQUESTS, POLICY_FACT.table
    )
    create_full_queue_load(tables, warehouse, NIGHTLY_LOAD, DELTA_MAIN).run(NOW)
    return warehouse.read(POLICY_FACT.table)


def incremental_load_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Leave a nightly run open, restart it the next morning and return the policy fact.

    The restart recovers its state from the warehouse path alone. It reprocesses the interrupted
    run's policies, which changes only their ``updated_at``.
    """
    tables, warehouse = create_workspace(
        spark, sf_dir, CONTROL, REQUESTS, POLICY_FACT.table
    )
    interrupted_load = create_full_queue_load(
        tables, warehouse, POLICY_LOAD, DELTA_MAIN
    )
    interrupted_load.process.configure(DELTA_CHUNK, NOW)
    interrupted_load.load(interrupted_load.open(NOW), NOW)

    reopened_warehouse = Warehouse(spark, warehouse.folder.path)
    create_full_queue_load(tables, reopened_warehouse, POLICY_LOAD, DELTA_MAIN).run(
        NEXT_MORNING
    )
    return reopened_warehouse.read(POLICY_FACT.table)


def bucketed_incremental_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the policy fact after two loads, the first of which buckets it by key range.

    The nightly load rewrites the attached files into one file per key range. Subsequent loads,
    here the morning run, read and rewrite only the files whose ranges contain their keys.
    """
    tables, warehouse = create_workspace(
        spark, sf_dir, CONTROL, REQUESTS, POLICY_FACT.table
    )
    load = create_full_queue_load(tables, warehouse, POLICY_LOAD, DELTA_MAIN)
    load.process.configure(DELTA_CHUNK, NOW)
    load.run(NOW)
    load.run(NEXT_MORNING)
    return warehouse.read(POLICY_FACT.table)


def consecutive_nightly_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the policy fact after four consecutive nightly loads that share only persisted state.

    Each run processes the reload requests submitted by its run time and leaves later ones queued.
    """
    tables, warehouse = create_workspace(
        spark, sf_dir, CONTROL, REQUESTS, POLICY_FACT.table
    )
    Process(warehouse, DELTA_MAIN).configure(DELTA_CHUNK, NIGHTLY_RUN_TIMES[0])
    for run_time in NIGHTLY_RUN_TIMES:
        reopened_warehouse = Warehouse(spark, warehouse.folder.path)
        IncrementalLoad(tables, reopened_warehouse, POLICY_LOAD, DELTA_MAIN).run(
            run_time
        )
    return warehouse.read(POLICY_FACT.table)


def seeded_initial_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the policy fact after a run seeded with manually staged policies and those with claims."""
    tables, warehouse = create_workspace(spark, sf_dir, CONTROL, POLICY_FACT.table)
    load = create_full_queue_load(tables, warehouse, NIGHTLY_LOAD, DELTA_MAIN)
    staging = load.staging(POLICY_SOURCE)
    claim_policy_ids = tables.read(CLAIMS).select("policy_id")
    run_concurrently(
        spark,
        lambda: load.process.configure(SEEDED_CHUNK, NOW),
        lambda: restore_source_staging(tables, staging),
        lambda: staging.seed(claim_policy_ids, NOW),
    )
    load.run(NOW)
    return warehouse.read(POLICY_FACT.table)


def backfill_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill an empty policy fact, committing each 180-day chunk; return per-chunk stats."""
    tables, warehouse = create_workspace(spark, sf_dir, CONTROL, REQUESTS)
    load = create_full_queue_load(tables, warehouse, POLICY_LOAD, HISTORY_LOAD)
    load.process.configure(BACKFILL_CHUNK_DAYS, NOW)
    chunk_stats, total_rows, total_premium = [], 0, 0
    for run_no, report in enumerate(load.catch_up(NOW), start=1):
        merge_result = report.merges[POLICY_FACT.table.name]
        total_rows = total_rows + merge_result.inserted
        total_premium = total_premium + merge_result.gains["premium"]
        chunk_stats.append(
            {
                "run_no": run_no,
                "extract_from": report.window.extract_from,
                "extract_to": report.window.extract_to,
                "rows_inserted": merge_result.inserted,
                "rows_updated": merge_result.updated,
                "fact_rows": total_rows,
                "fact_premium": total_premium,
            }
        )
    return BACKFILL_REPORT.to_frame(spark, chunk_stats)


def per_batch_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run each batch with its own watermark and return the accumulated staging rows.

    Manually staged keys for sources outside these batches are preserved.
    """
    tables, warehouse = create_workspace(
        spark, sf_dir, CONTROL, REQUESTS, POLICY_FACT.table
    )
    staging_tables = [
        SourceStaging(warehouse, source, source.batch)
        for source in NIGHTLY_LOAD.sources
    ]
    map_concurrently(spark, partial(restore_source_staging, tables), staging_tables)
    run_batches(tables, warehouse, NIGHTLY_LOAD, NOW, served_only=False)
    is_batch_source = F.col("table_source").isin(
        [source.name for source in NIGHTLY_LOAD.sources]
    )
    other_source_keys = read_existing_staging(tables, "SOURCE", "number_id").filter(
        ~is_batch_source
    )
    return (
        _union_staging_tables(staging_tables)
        .drop("batch_name")
        .union(other_source_keys)
    )


def extract_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run only the extract step of the open weekly catch-up run and return the staged keys."""
    tables, warehouse = create_workspace(spark, sf_dir, CONTROL, REQUESTS)
    load = create_full_queue_load(tables, warehouse, NIGHTLY_LOAD, WEEKLY_CATCHUP)
    load.extract_all()
    return _union_staging_tables(map(load.staging, NIGHTLY_LOAD.sources))


def merge_staged_policies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run only the open catch-up run's merge step on manually staged keys; return per-key outcomes."""
    tables, warehouse = create_workspace(spark, sf_dir, CONTROL, POLICY_FACT.table)
    load = create_full_queue_load(tables, warehouse, POLICY_LOAD, WEEKLY_CATCHUP)
    staging = load.staging(POLICY_SOURCE)
    restore_source_staging(tables, staging)
    keys = staging.keys()
    fact_before = warehouse.read(POLICY_FACT.table)
    load.merge(POLICY_FACT, NOW, keys=keys)
    return merge_outcomes(
        keys, tables.read(POLICIES), fact_before, warehouse.read(POLICY_FACT.table)
    )


def repair_fact_by_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Queue and reload every missing or stale policy, and report whether each was repaired."""
    tables, warehouse = create_workspace(
        spark, sf_dir, CONTROL, REQUESTS, POLICY_FACT.table
    )
    load = create_full_queue_load(tables, warehouse, POLICY_LOAD, DELTA_MAIN)
    load.process.configure(DELTA_CHUNK, NOW)
    outcomes = repair_by_reload(load, POLICY_FACT, NOW, OPERATOR_USER)
    return outcomes.selectExpr(
        "policy_id", "queued", "repaired", "premium AS fact_premium"
    )


def _union_staging_tables(staging_tables: Iterable[SourceStaging]) -> DataFrame:
    def read_tagged_keys(staging: SourceStaging) -> DataFrame:
        batch_name = F.lit(staging.source.batch)
        source_name = F.lit(staging.source.name)
        return staging.read().select(
            batch_name.alias("batch_name"), source_name.alias("table_source"), "*"
        )

    return reduce(DataFrame.unionByName, map(read_tagged_keys, staging_tables))
