"""Reports over an exported data dictionary.

Entries share one table, tagged by ``entry_kind``: COLUMN, CONSTRAINT, CONSTRAINT_COLUMN or
INDEX_COLUMN. Names are only unique within an owner, so every join includes ``owner_name``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideload.functions.keys import DATE, NUMBER, TEXT

TABLE = ["owner_name", "table_name"]
COLUMN = [*TABLE, "column_name"]
CONSTRAINT = ["owner_name", "object_name"]

# Maps each supported dictionary data type to its staging table.
STAGING_OF_TYPE = {"NUMBER": NUMBER, "VARCHAR2": TEXT, "DATE": DATE}


def primary_key_columns(entries: DataFrame) -> DataFrame:
    """Return each primary key column, with its minimum position in the key as ``pk``."""
    pk_constraints = (
        _filter_by_kind(entries, "CONSTRAINT")
        .filter("constraint_type = 'P'")
        .select(*CONSTRAINT, "table_name")
        .distinct()
    )
    constraint_columns = (
        _filter_by_kind(entries, "CONSTRAINT_COLUMN")
        .filter("column_name IS NOT NULL")
        .groupBy(*CONSTRAINT, "column_name")
        .agg(F.min("column_position").alias("pk"))
    )
    return (
        constraint_columns.join(pk_constraints, CONSTRAINT)
        .groupBy(*COLUMN)
        .agg(F.min("pk").alias("pk"))
    )


def index_positions(entries: DataFrame) -> DataFrame:
    """Return each indexed column's comma-separated positions, by index name and then position."""
    positions_sql = (
        "listagg(CAST(column_position AS STRING), ', ') "
        "WITHIN GROUP (ORDER BY object_name NULLS LAST, column_position) AS index_pos"
    )
    return (
        _filter_by_kind(entries, "INDEX_COLUMN")
        .groupBy(*COLUMN)
        .agg(F.expr(positions_sql))
    )


def describe_columns(entries: DataFrame) -> DataFrame:
    """Return each table's columns sorted by name, with key and index positions and statistics."""
    return (
        _filter_by_kind(entries, "COLUMN")
        .join(primary_key_columns(entries), COLUMN, "left")
        .join(index_positions(entries), COLUMN, "left")
        .selectExpr(
            *COLUMN,
            "data_type",
            "column_position AS id",
            "pk",
            "index_pos",
            "is_nullable",
            "num_distinct",
            "num_nulls",
            "density",
            "histogram",
            "virtual_column",
        )
        .repartition("owner_name", "table_name")
        .sortWithinPartitions(*COLUMN)
    )


def staging_routes(entries: DataFrame, change_column: str = "CHANGED_AT") -> DataFrame:
    """Return the typed staging table for each table's key, or the reason it cannot be extracted."""
    columns = _filter_by_kind(entries, "COLUMN").selectExpr(
        *COLUMN, "data_type", "true AS declared"
    )
    key_columns = primary_key_columns(entries).selectExpr(*COLUMN, "true AS in_key")
    per_column = (
        columns.unionByName(key_columns, allowMissingColumns=True)
        .groupBy(*COLUMN)
        .agg(*(F.min(name).alias(name) for name in ("data_type", "declared", "in_key")))
    )
    is_declared = F.col("declared")
    tables = per_column.groupBy(*TABLE).agg(
        F.bool_or(is_declared).alias("declared"),
        F.count_if(is_declared & (F.col("column_name") == change_column)).alias(
            "change_columns"
        ),
        F.expr("CAST(count(in_key) AS INT) AS key_columns"),
        F.expr("min(if(in_key, column_name, NULL)) AS key_column"),
        F.expr("min(if(in_key, data_type, NULL)) AS key_type"),
    )
    type_cases = " ".join(
        f"WHEN key_type = '{data_type}' THEN '{route}'"
        for data_type, route in STAGING_OF_TYPE.items()
    )
    return tables.filter(is_declared).selectExpr(
        *TABLE,
        "key_columns",
        "if(key_columns = 1, key_column, NULL) AS key_column",
        "CASE WHEN key_columns = 0 THEN 'NO_KEY' WHEN key_columns > 1 THEN 'COMPOSITE_KEY' "
        f"WHEN change_columns = 0 THEN 'NO_CHANGE_TIME' {type_cases} ELSE 'UNSUPPORTED' END AS route",
    )


def _filter_by_kind(entries: DataFrame, kind: str) -> DataFrame:
    return entries.filter(F.col("entry_kind") == kind)
