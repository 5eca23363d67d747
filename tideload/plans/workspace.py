"""Shared setup for the plans: fixed run timestamps and a warehouse seeded from input tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideload.functions.keys import DATE, NUMBER, TEXT, get_key_kind
from tideload.insurance import KEY_SOURCES, STAGED_KEYS
from tideload.jobs.incremental import IncrementalLoad, LoadModel
from tideload.jobs.staging import SourceStaging
from tideload.session import make_scratch_path
from tideload.sources.archive import DayArchive
from tideload.sources.files import Folder
from tideload.sources.tables import ParquetTables, Source, Table, TableReader
from tideload.sources.warehouse import Warehouse

NOW = datetime(2025, 9, 16, 2)
LAST_LOAD = datetime(2025, 9, 13, 2)
NEXT_MORNING = datetime(2025, 9, 16, 8)
HISTORY_START = datetime(2021, 11, 1)

OPERATOR_USER = "operator"

# The column of staged_keys that holds each type of key.
TYPED_KEY_COLUMNS = {NUMBER: "number_id", TEXT: "text_id", DATE: "date_id"}

# The (detail, amount) expressions used to identify each source's rows in plan output.
SOURCE_DETAIL_COLUMNS = {
    "POLICIES": ("policy_status", "premium"),
    "CLAIMS": ("claim_status", "reserve"),
    "POLICYHOLDERS": ("surname", "NULL"),
}


def read(spark: SparkSession, sf_dir: str, table: Table) -> DataFrame:
    return ParquetTables(spark, sf_dir).read(table)


def create_workspace(
    spark: SparkSession, sf_dir: str, *seed_tables: Table
) -> tuple[ParquetTables, Warehouse]:
    """Return a reader for ``sf_dir`` and a new warehouse with ``seed_tables`` attached from it."""
    tables = ParquetTables(spark, sf_dir)
    warehouse = Warehouse(spark, make_scratch_path(spark, "warehouse"))
    for table in seed_tables:
        warehouse.attach(table, tables.path(table))
    return tables, warehouse


def create_full_queue_load(
    tables: TableReader, warehouse: Warehouse, model: LoadModel, process: str
) -> IncrementalLoad:
    """Create a load that processes and completes all pending requests.

    This is safe because no new requests can arrive while a plan runs.
    """
    return IncrementalLoad(tables, warehouse, model, process, served_only=False)


def create_archive(spark: SparkSession, table: Table, time_column: str) -> DayArchive:
    root = Folder(spark, make_scratch_path(spark, "archive")).make()
    return DayArchive(spark, root.path, table, time_column)


def read_existing_staging(
    tables: ParquetTables, staging_kind: str, key_column: str
) -> DataFrame:
    """Read previously staged rows of ``staging_kind``, aliasing the key to ``record_id``."""
    staged_keys = tables.read(STAGED_KEYS).filter(F.col("staging_kind") == staging_kind)
    return staged_keys.selectExpr(
        "table_source", f"{key_column} AS record_id", "extracted_at"
    )


def restore_source_staging(tables: ParquetTables, staging: SourceStaging) -> None:
    """Append a source's manually staged keys to its staging table."""
    staged_keys = read_existing_staging(tables, "SOURCE", "number_id")
    source_keys = staged_keys.filter(F.col("table_source") == staging.source.name)
    staging.warehouse.append(staging.table, source_keys)


def build_typed_key_exprs(key: str, key_kind: str) -> list[str]:
    """Build SQL expressions that put the key in its typed column and NULL in the other two."""
    return [
        f"{key if kind == key_kind else 'NULL'} AS {name}"
        for kind, name in TYPED_KEY_COLUMNS.items()
    ]


def read_source_details(
    warehouse: Warehouse, get_table: Callable[[Source], Table]
) -> DataFrame:
    """Union all sources' warehouse rows, selecting typed key, detail, amount and change time."""

    def read_details(source: Source) -> DataFrame:
        detail, amount = SOURCE_DETAIL_COLUMNS[source.name]
        return warehouse.read(get_table(source)).selectExpr(
            f"'{source.name}' AS table_source",
            *build_typed_key_exprs(source.key, get_key_kind(source.key_type)),
            f"{detail} AS detail",
            f"{amount} AS amount",
            source.changed_at,
        )

    return reduce(DataFrame.union, map(read_details, KEY_SOURCES))
