"""Table definitions and the readers that load them as DataFrames."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from typing import Any, Protocol, runtime_checkable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tideload.errors import STALE_COPY, LoadError
from tideload.functions.times import TimeWindow
from tideload.session import get_shuffle_parallelism
from tideload.sources.files import Folder

MIN_ROWS_PER_FILE = 1 << 15


@dataclass(frozen=True)
class Partitioning:
    """A partition spec: one directory per value of a SQL ``expression``, such as a month.

    The expression must return a non-null string that needs no escaping in a directory name.
    Set ``few`` for a low-cardinality expression to write rows without a shuffle.
    """

    name: str
    expression: str
    few: bool = False


@dataclass(frozen=True)
class Clustering:
    """Range clustering on ``key``, so that merges and lookups can skip files without their keys.

    If the key is not unique, list tiebreaker columns in ``then_by`` to spread a hot key across
    multiple files and tasks. Each file contains at most ``max_rows`` rows.
    """

    key: str
    then_by: tuple[str, ...] = ()
    max_rows: int = 1 << 23

    def file_rows(self, total_rows: int, num_tasks: int) -> int:
        """Return the target rows per file: half of ``max_rows``, or fewer to avoid idle tasks."""
        return min(
            max(total_rows // num_tasks, MIN_ROWS_PER_FILE), -(-self.max_rows // 2)
        )


@dataclass(frozen=True)
class Table:
    """A table's name, schema and, for large warehouse tables, the storage layout all jobs maintain.

    For a source partitioned by change date, ``day_column`` names the partition column.
    """

    name: str
    columns: Mapping[str, str]
    partitioning: Partitioning | None = None
    clustering: Clustering | None = None
    day_column: str | None = None

    def __post_init__(self) -> None:
        if self.partitioning and self.partitioning.name in self.columns:
            raise ValueError(
                f"the partitioning of {self.name} needs a name that no column has"
            )
        if self.partitioning and self.clustering:
            raise ValueError(
                f"{self.name} can be partitioned or clustered, but not both"
            )

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def conform(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Select and cast the declared columns in schema order, followed by ``extra_exprs``."""
        cast_exprs = (
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in self.columns.items()
        )
        return df.selectExpr(*cast_exprs, *extra_exprs)

    def to_arrow(self, records: Sequence[Mapping[str, Any]]) -> pa.Table:
        """Convert a few driver-side records (e.g. log entries) to Arrow; missing fields are null."""
        return pa.Table.from_pylist(
            list(records), to_arrow_schema(StructType.fromDDL(self.ddl))
        )

    def to_frame(
        self, spark: SparkSession, records: Sequence[Mapping[str, Any]]
    ) -> DataFrame:
        """Convert driver-side records to a DataFrame with the table's schema."""
        return spark.createDataFrame(self.to_arrow(records), self.ddl)

    def read(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        """Read Parquet files or directories, returning an empty DataFrame if ``paths`` is empty."""
        return (
            spark.read.schema(self.ddl).parquet(*paths)
            if paths
            else self.to_frame(spark, [])
        )


@dataclass(frozen=True)
class Source:
    """A source table whose changes are tracked by a key and a change timestamp.

    ``name`` is its ``table_source`` in staging and in reload requests, and ``batch`` is the group
    of sources it is extracted with. ``unique_key`` declares that the key has no duplicates, which
    avoids a shuffle. ``children`` are sources whose key is a foreign key to this one: a changed
    child row marks its parent as changed.
    """

    name: str
    table: Table
    key: str
    changed_at: str = "changed_at"
    batch: str | None = None
    unique_key: bool = False
    children: tuple[Source, ...] = ()

    @property
    def key_type(self) -> str:
        return self.table.columns[self.key]


class TableReader(Protocol):
    """A reader of a job's source tables. Each call sees the table's current state."""

    def read(self, table: Table) -> DataFrame: ...


@runtime_checkable
class DayPartitionReader(TableReader, Protocol):
    """A reader that prunes a table's ``day_column`` partitions to a time window."""

    def read_days(self, table: Table, window: TimeWindow) -> DataFrame: ...


@runtime_checkable
class KeyPruningReader(TableReader, Protocol):
    """A reader that skips data which cannot match any value in a column of ``keys_df``."""

    def read_near(self, table: Table, keys_df: DataFrame) -> DataFrame: ...


@runtime_checkable
class ReplicaReader(TableReader, Protocol):
    """A reader of replicas, each containing only the changes made before its watermark."""

    def current_until(self, table: Table) -> datetime: ...


def require_fresh(reader: TableReader, table: Table, as_of: datetime | None) -> None:
    """Raise STALE_COPY if the reader may be missing changes made to the table before ``as_of``."""
    if (
        as_of
        and isinstance(reader, ReplicaReader)
        and reader.current_until(table) < as_of
    ):
        raise LoadError(
            STALE_COPY, f"the copy of {table.name} must be refreshed up to {as_of}"
        )


@dataclass(frozen=True)
class ParquetTables:
    """Tables stored as ``<folder>/<name>.parquet``, each a single file or a directory.

    A declared column that is missing from the files is read as null. With ``strict`` it raises an
    error instead, at the cost of reading one file's footer.
    """

    spark: SparkSession
    folder: str
    strict: bool = False

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        if self.strict:
            return table.conform(self.spark.read.parquet(self.path(table)))
        df = table.read(self.spark, [self.path(table)])
        return df.drop(table.day_column) if table.day_column else df

    def write_by_day(self, source: Source, df: DataFrame) -> None:
        """Append rows to a source's daily partitions. Null timestamps use the default partition."""
        table = source.table
        day_column = source.table.day_column
        dated_df = table.conform(
            df, f"CAST(`{source.changed_at}` AS DATE) AS `{day_column}`"
        )
        dated_df.hint("rebalance", day_column).write.parquet(
            self.path(table), "append", day_column
        )

    def day_folders(self, table: Table, window: TimeWindow) -> list[str]:
        """List the ``<day_column>=yyyy-MM-dd`` partition directories that overlap the window."""
        root = Folder(self.spark, self.path(table))
        pattern = re.compile(rf"{re.escape(table.day_column)}=(\d{{4}}-\d\d-\d\d)")
        matches = filter(None, map(pattern.fullmatch, root.names()))
        return [
            root / match[0]
            for match in matches
            if window.touches(date.fromisoformat(match[1]))
        ]

    def read_days(self, table: Table, window: TimeWindow) -> DataFrame:
        """Read the window's :meth:`day_folders` without listing files in any other partition."""
        folders = self.day_folders(table, window)
        if not folders:
            return table.to_frame(self.spark, [])
        reader = self.spark.read.option("basePath", self.path(table))
        reader = reader if self.strict else reader.schema(table.ddl)
        return table.conform(
            reader.parquet(*folders).where(window.touches_day(table.day_column))
        )

    def stream(self, table: Table, **options: Any) -> DataFrame:
        """Read the table as a streaming file source.

        Unless ``options`` are given, each micro-batch is limited to 1 GiB per task.
        """
        options = options or {
            "maxBytesPerTrigger": get_shuffle_parallelism(self.spark) << 30
        }
        # The file source requires a directory unless given a glob, which can match a single file.
        pattern = f"{self.folder}/{{{table.name}.parquet}}"
        return (
            self.spark.readStream.schema(table.ddl).options(**options).parquet(pattern)
        )


@dataclass(frozen=True)
class CatalogTables:
    """Tables of one database in the session's catalog."""

    spark: SparkSession
    database: str

    def read(self, table: Table) -> DataFrame:
        return table.conform(self.spark.table(f"{self.database}.{table.name}"))

    def read_days(self, table: Table, window: TimeWindow) -> DataFrame:
        """Read the partitions that overlap the window, using catalog partition pruning."""
        df = self.spark.table(f"{self.database}.{table.name}")
        return table.conform(df.where(window.touches_day(table.day_column)))
