"""Propagate changes up a foreign key graph, so that a changed row flags all of its ancestors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideload.functions.keys import is_valid_key
from tideload.functions.times import TimeWindow
from tideload.operators.changes import read_changes
from tideload.operators.facts import read_near
from tideload.operators.joins import prefilter_by_keys, store
from tideload.sources.tables import Source, TableReader

CASCADE_COLUMNS = (
    "record_id",
    "own_change",
    "in_source",
    "staged_children",
    "last_change",
)


@dataclass(frozen=True)
class ForeignKey:
    """A ``column`` of the ``child`` source that references the key of the ``parent`` source."""

    child: Source
    column: str
    parent: Source

    def __post_init__(self) -> None:
        if self.child.table.columns.get(self.column) != self.parent.key_type:
            raise ValueError(
                f"{self.child.name} has no {self.parent.key_type} {self.column}"
            )


@dataclass(frozen=True)
class CascadeLevel:
    """A source's materialized ``CASCADE_COLUMNS``, one row per key and foreign key combination."""

    source: Source
    rows: DataFrame

    @property
    def keys(self) -> DataFrame:
        """The ``CASCADE_COLUMNS``, deduplicated to one row per key."""
        df = self.rows.select(*CASCADE_COLUMNS)
        return df if self.source.unique_key else df.distinct()

    def parents(self, columns: Sequence[str], key_type: str) -> DataFrame:
        """Return one row per key and distinct parent key that it references in ``columns``."""
        parent_keys = F.array_distinct(F.array(*map(_parent_column_name, columns)))
        edges = self.rows.select(
            "record_id", F.explode(parent_keys).alias("parent"), "last_change"
        )
        edges = edges.filter(is_valid_key(F.col("parent"), key_type))
        return edges if self.source.unique_key else edges.distinct()


def sort_children_first(
    sources: Sequence[Source], foreign_keys: Sequence[ForeignKey]
) -> list[Source]:
    """Sort sources topologically, children first. Raise ValueError on a foreign key cycle."""
    sources_by_name = {source.name: source for source in sources}
    sorter = TopologicalSorter(dict.fromkeys(sources_by_name, ()))
    for fk in foreign_keys:
        if not {fk.child.name, fk.parent.name} <= sources_by_name.keys():
            raise ValueError(
                f"{fk.child.name}.{fk.column} leads outside the given sources"
            )
        sorter.add(fk.parent.name, fk.child.name)
    return [sources_by_name[name] for name in sorter.static_order()]


def cascade_changes(
    reader: TableReader,
    source: Source,
    foreign_keys: Sequence[ForeignKey],
    child_levels: Mapping[str, CascadeLevel],
    window: TimeWindow,
) -> CascadeLevel:
    """Find the source keys that changed in the window or are referenced from ``child_levels``.

    ``own_change`` is true if the key itself changed. ``staged_children`` counts the direct child
    keys that reference it, and ``last_change`` is the latest change across its own rows and all its
    descendants. Orphaned keys are kept with ``in_source`` false and do not propagate further. Null
    and empty keys are dropped.

    Children are aggregated per parent before any join, so high fan-out does not cause join skew.
    Only the source's changed rows and the rows of referenced keys are shuffled.
    """
    fk_columns = {fk.column for fk in foreign_keys if fk.child.name == source.name}
    parent_cols = [
        F.col(column).alias(_parent_column_name(column))
        for column in sorted(fk_columns)
    ]
    key = F.col(source.key)
    changed = read_changes(reader, source, window).filter(
        is_valid_key(key, source.key_type)
    )
    change_cols = [
        key.alias("record_id"),
        F.lit(True).alias("own_change"),
        F.lit(0).cast("bigint").alias("staged_children"),
        F.col(source.changed_at).alias("last_change"),
    ]
    source_cols = [F.lit(True).alias("in_source"), *parent_cols]

    fks_by_child: dict[str, list[str]] = {}
    for fk in foreign_keys:
        if fk.parent.name == source.name:
            fks_by_child.setdefault(fk.child.name, []).append(fk.column)
    if not fks_by_child and source.unique_key:
        return CascadeLevel(
            source, store(changed.select(*change_cols, *source_cols)).rows
        )

    edges = (
        child_levels[name].parents(cols, source.key_type)
        for name, cols in fks_by_child.items()
    )
    child_changes = (
        df.selectExpr("parent", "false", "1L", "last_change") for df in edges
    )
    staged = store(
        reduce(DataFrame.union, child_changes, changed.select(change_cols))
        .groupBy("record_id")
        .agg(
            F.bool_or("own_change").alias("own_change"),
            F.sum("staged_children").alias("staged_children"),
            F.max("last_change").alias("last_change"),
        )
    )
    keys = staged.select("record_id")
    source_df = read_near(reader, source.table, keys.rows.toDF(source.key))
    source_df = prefilter_by_keys(
        source_df.select(key.alias("record_id"), *source_cols), keys
    )
    joined = staged.rows.join(
        source_df if source.unique_key else source_df.distinct(), "record_id", "left"
    )
    return CascadeLevel(source, store(joined.fillna({"in_source": False})).rows)


def _parent_column_name(column: str) -> str:
    return f"parent_{column}"
