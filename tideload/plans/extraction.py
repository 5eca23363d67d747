"""Plans that stage changed keys without loading a fact table, and clean up staging."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideload.errors import LoadError
from tideload.functions.keys import DATE, NUMBER, TEXT, format_key
from tideload.insurance import (
    CLAIM_WITH_ACTIVITIES,
    DELTA_MAIN,
    FIRST_EXTRACT,
    FOREIGN_KEYS,
    KEY_EXTRACT,
    KEY_SOURCES,
    LINKED_SOURCES,
    POLICY_HISTORY,
    POLICY_HISTORY_BY_DAY,
    POLICY_SOURCE,
    POLICY_VERSIONS,
    STAGED_KEYS,
    WEEKLY_CATCHUP,
)
from tideload.jobs.fetch import (
    MAX_TIMESTAMP,
    KeyedSources,
    fetch_staged_rows,
    fetched_rows,
)
from tideload.jobs.key_extraction import KeyExtraction, get_key_count_staging_table
from tideload.jobs.process import get_delta_window
from tideload.jobs.staging import (
    prepare_staging_upsert,
    clean_staging,
    count_active_runs,
    get_staging_folders,
)
from tideload.operators import changes
from tideload.plans.workspace import (
    HISTORY_START,
    NOW,
    TYPED_KEY_COLUMNS,
    build_typed_key_exprs,
    read_existing_staging,
    read_source_details,
    create_workspace,
)
from tideload.session import make_scratch_path, map_concurrently, run_concurrently
from tideload.sources.schemas import (
    CONTROL,
    SHARED_STAGING,
    STAGING_PREFIX,
    TYPED_STAGING,
)
from tideload.sources.tables import ParquetTables, Partitioning, Source, Table
from tideload.sources.warehouse import PendingWrite, Warehouse

CHUNK_LENGTH = timedelta(days=7)

DAY_PARTITION_RUN_TIMES = (datetime(2025, 9, 15), NOW)


def extract_cold_start(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run an initial extraction with no watermark, staging every policy with a change timestamp."""
    tables, warehouse = create_workspace(spark, sf_dir, CONTROL)
    KeyExtraction(tables, warehouse, [POLICY_SOURCE], FIRST_EXTRACT).replace_shared(NOW)
    return warehouse.read(SHARED_STAGING)


def extract_shared_staging(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overwrite shared staging with the changed number, text and date keys of three sources."""
    tables, warehouse = create_workspace(spark, sf_dir, CONTROL)
    KeyExtraction(tables, warehouse, KEY_SOURCES, KEY_EXTRACT).replace_shared(NOW)
    return warehouse.read(SHARED_STAGING)


def extract_cumulative_staging(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert changed keys into shared staging, preserving keys from earlier runs."""
    tables, warehouse = create_workspace(spark, sf_dir, CONTROL)
    warehouse.append(SHARED_STAGING, read_existing_staging(tables, "SHARED", "text_id"))
    KeyExtraction(tables, warehouse, KEY_SOURCES, KEY_EXTRACT).accumulate_shared(NOW)
    return warehouse.read(SHARED_STAGING)


def extract_typed_staging(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert changed keys into the number, text and date staging tables and return their union."""
    tables, warehouse = create_workspace(spark, sf_dir, CONTROL)

    def read_typed_staging(key_type: str) -> DataFrame:
        return warehouse.read(TYPED_STAGING[key_type]).selectExpr(
            f"'{key_type}' AS key_type",
            "table_source",
            *build_typed_key_exprs("record_id", key_type),
            "extracted_at",
        )

    _restore_typed_staging(tables, warehouse)
    KeyExtraction(tables, warehouse, KEY_SOURCES, KEY_EXTRACT).accumulate_typed(NOW)
    return (
        read_typed_staging(NUMBER)
        .union(read_typed_staging(TEXT))
        .union(read_typed_staging(DATE))
    )


def extract_cascading_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage changed activities and their parent claims and policies, reporting why each is staged.

    A claim or policy referenced by a staged child is staged even if it is missing from its source.
    """
    tables, warehouse = create_workspace(spark, sf_dir, CONTROL)
    extraction = KeyExtraction(tables, warehouse, LINKED_SOURCES, KEY_EXTRACT)
    keys_by_source = extraction.accumulate_cascading(NOW, FOREIGN_KEYS)

    def get_tagged_keys(source: Source) -> DataFrame:
        keys = keys_by_source[source.name].select(
            F.lit(source.name).alias("table_source"), "*"
        )
        return keys.withColumn(
            "record_id", format_key(F.col("record_id"), source.key_type)
        )

    return reduce(DataFrame.union, map(get_tagged_keys, LINKED_SOURCES))


def extract_from_day_folders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return staged policies and scan metrics for two runs on a feed partitioned by change date."""
    tables, warehouse = create_workspace(spark, sf_dir, CONTROL)
    source = POLICY_HISTORY_BY_DAY
    partitioned_tables = ParquetTables(spark, make_scratch_path(spark, "sources"))
    partitioned_tables.write_by_day(source, tables.read(POLICY_VERSIONS))
    extraction = KeyExtraction(partitioned_tables, warehouse, [source], KEY_EXTRACT)
    run_results = []
    for run_no, run_time in enumerate(DAY_PARTITION_RUN_TIMES, start=1):
        window = extraction.replace_counted(run_time)
        staged_keys = warehouse.read(get_key_count_staging_table(source)).selectExpr(
            f"{run_no} AS run_no",
            f"record_id AS {source.key}",
            "row_count",
            "last_changed_at",
            f"{len(partitioned_tables.day_folders(source.table, window))} AS days_read",
            f"{partitioned_tables.read_days(source.table, window).count()}L AS rows_in_days",
        )
        run_results.append(staged_keys)
    return reduce(DataFrame.union, run_results)


def keyed_source_fetch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fetch the source rows for the keys in typed staging from replicas clustered by key."""
    tables, warehouse = create_workspace(spark, sf_dir)
    replicas = KeyedSources(warehouse, KEY_SOURCES)
    run_concurrently(
        spark,
        lambda: replicas.store(tables, MAX_TIMESTAMP),
        lambda: _restore_typed_staging(tables, warehouse),
    )
    fetch_staged_rows(replicas, warehouse, KEY_SOURCES)
    return read_source_details(warehouse, fetched_rows)


def stage_child_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the keys of claims that changed or have a changed activity into text staging."""
    tables, warehouse = create_workspace(spark, sf_dir)
    source = CLAIM_WITH_ACTIVITIES
    staging = TYPED_STAGING[TEXT]
    window = get_delta_window(tables.read(CONTROL), KEY_EXTRACT, NOW)
    existing_keys = _read_existing_typed_staging(tables, TEXT).filter(
        F.col("table_source") == source.name
    )
    warehouse.append(staging, existing_keys)

    keys = changes.tag_keys(
        changes.changed_keys(tables, source, window), source
    ).distinct()
    warehouse.publish(prepare_staging_upsert(warehouse, staging, keys, NOW).draft)
    return warehouse.read(staging)


def parents_of_changed_children(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return existing claims with an activity that changed since the key extraction watermark."""
    tables = ParquetTables(spark, sf_dir)
    window = get_delta_window(tables.read(CONTROL), KEY_EXTRACT, NOW)
    return changes.parents_of_changed_children(tables, CLAIM_WITH_ACTIVITIES, window)


def backfill_chunk_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the policy keys for all weekly backfill chunks in one write, partitioned by chunk."""
    tables, warehouse = create_workspace(spark, sf_dir)
    versions = tables.read(POLICY_VERSIONS)
    keys = changes.chunk_keys(
        versions, POLICY_HISTORY, HISTORY_START, NOW, CHUNK_LENGTH
    )
    chunk_partitioning = Partitioning("chunk", "CAST(chunk_no AS STRING)")
    staging = Table(f"{STAGING_PREFIX}chunks", dict(keys.dtypes), chunk_partitioning)
    warehouse.append(staging, keys)
    return warehouse.read(staging)


def staging_cleanup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean staging for the weekly catch-up, then the nightly load; return before/after row counts.

    Cleanup is rejected and deletes nothing if the process has a run in progress.
    """
    tables, warehouse = create_workspace(spark, sf_dir, CONTROL)
    _restore_all_staging(tables, warehouse)

    def snapshot_staging(call_count: int) -> DataFrame:
        folders = chain.from_iterable(
            get_staging_folders(warehouse, DELTA_MAIN).values()
        )
        staged_keys = warehouse.read_folders(STAGED_KEYS, list(folders))
        return staged_keys.selectExpr(
            "staging_kind", "table_source", f"{call_count} AS calls"
        )

    snapshots, summaries = snapshot_staging(0), []
    for call_no, process in enumerate((WEEKLY_CATCHUP, DELTA_MAIN), start=1):
        active_runs = count_active_runs(warehouse, process)
        error_code = None
        try:
            clean_staging(warehouse, process)
        except LoadError as exc:
            error_code = exc.code
        snapshots = snapshots.union(snapshot_staging(call_no))
        summaries.append(
            F.struct(
                F.lit(call_no).alias("call_no"),
                "staging_kind",
                "table_source",
                F.lit(active_runs).cast("bigint").alias("active_runs"),
                F.lit(error_code).cast("string").alias("error"),
                F.count_if(F.col("calls") == call_no - 1).alias("rows_before"),
                F.count_if(F.col("calls") == call_no).alias("rows_after"),
            )
        )
    per_table = snapshots.groupBy("staging_kind", "table_source")
    return per_table.agg(F.array(*summaries).alias("summaries")).select(
        F.inline("summaries")
    )


def _read_existing_typed_staging(tables: ParquetTables, key_type: str) -> DataFrame:
    return read_existing_staging(tables, "TYPED", TYPED_KEY_COLUMNS[key_type]).filter(
        "record_id IS NOT NULL"
    )


def _restore_typed_staging(tables: ParquetTables, warehouse: Warehouse) -> None:
    def restore_table(key_type: str) -> None:
        warehouse.append(
            TYPED_STAGING[key_type], _read_existing_typed_staging(tables, key_type)
        )

    map_concurrently(warehouse.spark, restore_table, TYPED_STAGING)


def _restore_all_staging(tables: ParquetTables, warehouse: Warehouse) -> None:
    """Split staged_keys into one table per staging kind and source in a single pass."""
    partition_expr = "hex(xxhash64(staging_kind, table_source))"
    partitioned_table = Table(
        STAGED_KEYS.name, STAGED_KEYS.columns, Partitioning("name", partition_expr)
    )
    folders = warehouse.draft_append(partitioned_table, tables.read(STAGED_KEYS)).added
    warehouse.publish(
        *(
            PendingWrite(STAGING_PREFIX + folder.rpartition("=")[2], added=(folder,))
            for folder in folders
        )
    )
