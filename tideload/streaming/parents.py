"""Join a child stream to its parent stream, regardless of arrival order."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideload.functions.keys import is_valid_key
from tideload.functions.times import OVERLAP, interval_literal
from tideload.operators.cascade import ForeignKey
from tideload.operators.joins import (
    SizedFrame,
    lookup_join,
    prefilter_by_keys,
    store,
    anti_join_keys,
)
from tideload.session import run_concurrently
from tideload.sources.tables import Clustering, Table
from tideload.sources.warehouse import PendingWrite, Snapshot, Warehouse
from tideload.streaming.sinks import (
    UNTIL_CAUGHT_UP,
    Trigger,
    merge_batch,
    write_stream_to_warehouse,
    taken,
)


@dataclass(frozen=True)
class ParentMatch:
    """Configures a join on foreign key ``link`` that adds ``inherited`` parent columns to children.

    Both sources must have unique keys. The job maintains three tables, each clustered by its
    lookup key, so a batch reads only the files covering its own keys.
    """

    link: ForeignKey
    inherited: tuple[str, ...]
    overlap: timedelta = OVERLAP

    def __post_init__(self) -> None:
        if not (self.link.child.unique_key and self.link.parent.unique_key):
            raise ValueError(
                f"{self.link.child.name} and {self.link.parent.name} need unique keys"
            )

    @property
    def matches(self) -> Table:
        """Output table: one row per child with ``has_parent``, inherited columns and :meth:`timing`."""
        columns = (
            self._child
            | {"has_parent": "boolean"}
            | self._inherited
            | {"timing": "string"}
        )
        return Table(
            self._named("matches"), columns, clustering=Clustering(self.link.child.key)
        )

    @property
    def parents(self) -> Table:
        """Lookup table of all parents received so far, for children that arrive later."""
        key_schema = {self.link.column: self.link.parent.key_type}
        columns = key_schema | self._inherited | {"parent_at": "timestamp_ntz"}
        return Table(
            self._named("parents"), columns, clustering=Clustering(self.link.column)
        )

    @property
    def waiting(self) -> Table:
        """State table of unmatched children. Each is removed as soon as its parent arrives."""
        clustering = Clustering(self.link.column, then_by=(self.link.child.key,))
        columns = self._child | {"child_at": "timestamp_ntz"}
        return Table(self._named("waiting"), columns, clustering=clustering)

    def timing(self) -> Column:
        """Classify the parent's change time relative to the child's, regardless of arrival
        order: NO_PARENT, UNDATED, PARENT_FIRST, WITHIN_OVERLAP or LATE."""
        parent_at = F.col("parent_at")
        child_at = F.col("child_at")
        return (
            F.when(~F.col("has_parent"), "NO_PARENT")
            .when(parent_at.isNull() | child_at.isNull(), "UNDATED")
            .when(parent_at <= child_at, "PARENT_FIRST")
            .when(
                parent_at <= child_at + interval_literal(self.overlap), "WITHIN_OVERLAP"
            )
            .otherwise("LATE")
        )

    @property
    def _child(self) -> dict[str, str]:
        child = self.link.child
        return {child.key: child.key_type, self.link.column: self.link.parent.key_type}

    @property
    def _inherited(self) -> dict[str, str]:
        return {name: self.link.parent.table.columns[name] for name in self.inherited}

    def _named(self, suffix: str) -> str:
        return f"{self.link.child.table.name}_{self.link.column}_{suffix}"


def match_parents(
    children: DataFrame,
    parents: DataFrame,
    warehouse: Warehouse,
    config: ParentMatch,
    trigger: Trigger = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Maintain ``config.matches`` from both streams, with no limit on how late a parent arrives.

    A child is written immediately, joined to its parent if available. Otherwise it is buffered and
    updated when the parent arrives, with no further child event needed. Only unmatched children are
    buffered, and those of a hot key stay spread over tasks. Null or empty foreign keys never match.
    """
    foreign_key = config.link
    join_key = config.link.column
    has_valid_key = is_valid_key(F.col(join_key), foreign_key.parent.key_type)

    def prepare_writes(batch_df: DataFrame) -> list[PendingWrite]:
        parents_snapshot = warehouse.snapshot(config.parents)
        unmatched_snapshot = warehouse.snapshot(config.waiting)
        new_parents, new_children = run_concurrently(
            warehouse.spark,
            lambda: store(config.parents.conform(batch_df.filter("_is_parent"))),
            lambda: store(config.waiting.conform(batch_df.filter("NOT _is_parent"))),
        )
        new_parent_keys = new_parents.select(join_key)
        referenced_keys = new_children.select(join_key)
        existing_parents_df = anti_join_keys(
            prefilter_by_keys(
                parents_snapshot.rows_near(referenced_keys.rows), referenced_keys
            ),
            new_parent_keys,
        )
        candidates_df = prefilter_by_keys(
            unmatched_snapshot.rows_near(new_parent_keys.rows), new_parent_keys
        )
        parent_lookup, resolved_children = run_concurrently(
            warehouse.spark,
            lambda: store(
                existing_parents_df.unionByName(new_parents.rows).selectExpr(
                    "*", "true has_parent"
                )
            ),
            lambda: store(
                lookup_join(candidates_df, new_parent_keys, [join_key], "left_semi")
            ),
        )
        joined = lookup_join(
            new_children.rows.unionByName(resolved_children.rows),
            parent_lookup,
            [join_key],
        )
        joined = joined.fillna({"has_parent": False}).withColumn(
            "timing", config.timing()
        )
        is_unmatched = ~F.col("has_parent") & has_valid_key
        joined = store(joined, waiting=F.count_if(is_unmatched))
        unmatched_df = config.waiting.conform(joined.rows.filter(is_unmatched))
        delta_count = resolved_children.count + joined.metrics["waiting"]
        return run_concurrently(
            warehouse.spark,
            lambda: _upsert(warehouse, config.matches, joined),
            lambda: _upsert(warehouse, config.parents, new_parents),
            lambda: _prepare_unmatched_write(
                unmatched_snapshot, unmatched_df, resolved_children, delta_count
            ),
        )

    children_df = children.selectExpr(
        foreign_key.child.key, join_key, f"{foreign_key.child.changed_at} AS child_at"
    )
    parents_df = parents.selectExpr(
        f"{foreign_key.parent.key} AS {join_key}",
        *config.inherited,
        f"{foreign_key.parent.changed_at} AS parent_at",
    )
    combined_df = children_df.withColumn("_is_parent", F.lit(False)).unionByName(
        parents_df.filter(has_valid_key).withColumn("_is_parent", F.lit(True)),
        allowMissingColumns=True,
    )
    return write_stream_to_warehouse(
        combined_df, warehouse, config.matches.name, prepare_writes, trigger
    )


def _upsert(warehouse: Warehouse, table: Table, updates: SizedFrame) -> PendingWrite:
    return merge_batch(
        warehouse, table, updates, [table.clustering.key], taken(table.columns)
    )


def _prepare_unmatched_write(
    snapshot: Snapshot,
    unmatched_df: DataFrame,
    resolved_children: SizedFrame,
    delta_count: int,
) -> PendingWrite:
    """Add ``unmatched_df`` and remove ``resolved_children``, ``delta_count`` rows in total."""
    if not delta_count:
        return PendingWrite(snapshot.table.name)
    resolved_keys = resolved_children.select(*snapshot.table.clustering.then_by)

    def apply_changes(df: DataFrame) -> DataFrame:
        return anti_join_keys(df, resolved_keys).unionByName(unmatched_df)

    return snapshot.draft_change(
        unmatched_df.unionByName(resolved_children.rows), delta_count, apply_changes
    )
