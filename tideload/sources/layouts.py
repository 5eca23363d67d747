"""Directory layout of a single table write: unpartitioned or partitioned."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from tideload.sources.files import Folder
from tideload.sources.tables import Table


def repartition_for_write(table: Table, rows: DataFrame) -> DataFrame:
    """Shuffle rows by the table's partition column, if any, unless it has low cardinality."""
    if table.partitioning and not table.partitioning.few:
        return gather(_with_partition_column(table, rows), table.partitioning.name)
    return rows


def gather(rows: DataFrame, partition: str) -> DataFrame:
    """Rebalance by ``partition`` to avoid small files while splitting skewed partitions."""
    return rows.hint("rebalance", partition)


def write(table: Table, rows: DataFrame, path: str) -> tuple[str, ...]:
    """Write already repartitioned rows to a new ``path`` and return the output directories."""
    partition_cols = [table.partitioning.name] if table.partitioning else []
    writer = table.conform(
        _with_partition_column(table, rows) if partition_cols else rows, *partition_cols
    ).write
    if table.clustering:
        writer = writer.option("maxRecordsPerFile", table.clustering.max_rows)
    writer.parquet(path, partitionBy=partition_cols)
    if not partition_cols:
        return (path,)
    folder = Folder(rows.sparkSession, path)
    return tuple(folder / partition for partition in folder.names())


def get_folder_partition(table: Table, folder: str) -> str | None:
    """Return a directory's partition value, or None if it is unpartitioned and may contain any."""
    name = folder.rpartition("/")[2]
    prefix = f"{table.partitioning.name}="
    return name.removeprefix(prefix) if name.startswith(prefix) else None


def prune_folders(
    table: Table, folders: Sequence[str], partitions: Collection[str]
) -> tuple[str, ...]:
    """Return the directories that may contain rows of the given partitions."""
    included = {None, *partitions}
    return tuple(
        folder for folder in folders if get_folder_partition(table, folder) in included
    )


def _with_partition_column(table: Table, rows: DataFrame) -> DataFrame:
    name = table.partitioning.name
    expression = table.partitioning.expression
    return (
        rows
        if name in rows.columns
        else rows.selectExpr("*", f"{expression} AS `{name}`")
    )
