"""Fact tables: one row per source key, overwritten without history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideload.functions.times import timestamp_sql
from tideload.operators.joins import SizedFrame, lookup_join, prefilter_by_keys, store
from tideload.operators.merge import INSERT, UPDATE, upsert
from tideload.operators.summaries import SummaryTable
from tideload.sources.tables import KeyPruningReader, Source, Table, TableReader

AUDIT_TIMESTAMP_COLUMNS = ("inserted_at", "updated_at")

GONE = "GONE"
KEPT = "KEPT"


@dataclass(frozen=True)
class Rollup:
    """Fact columns computed as SQL aggregates over all child rows, or 0 if there are none."""

    child: Source
    aggregates: Mapping[str, str]


@dataclass(frozen=True)
class Fact:
    """A fact table and the source whose staged keys drive its loads.

    Its columns are the source columns of the same name, the ``rollups``, and the audit timestamps
    ``inserted_at`` and ``updated_at``. A load overwrites only the ``updatable`` columns; the rest
    are insert-only. Each merge reports the net change in the ``totals`` columns and refreshes
    any of the ``summaries`` that exist in the warehouse.
    """

    table: Table
    source: Source
    updatable: tuple[str, ...]
    rollups: tuple[Rollup, ...] = ()
    totals: tuple[str, ...] = ()
    summaries: tuple[SummaryTable, ...] = ()

    def __post_init__(self) -> None:
        if unknown := {*self.updatable, *self.totals} - set(self.attributes):
            raise ValueError(
                f"{self.table.name} has no attribute {', '.join(sorted(unknown))}"
            )

    @property
    def key(self) -> str:
        return self.source.key

    @property
    def attributes(self) -> list[str]:
        """All columns except the key and the audit timestamps."""
        return [
            name
            for name in self.table.columns
            if name not in (self.key, *AUDIT_TIMESTAMP_COLUMNS)
        ]

    @property
    def frozen(self) -> list[str]:
        return [name for name in self.attributes if name not in self.updatable]

    def on_match(self, now: datetime) -> dict[str, str]:
        """Return the SQL assignments for matched rows in a load at ``now``."""
        return {name: f"new.`{name}`" for name in self.updatable} | {
            "updated_at": timestamp_sql(now)
        }

    def on_insert(self, now: datetime) -> dict[str, str]:
        """Return the SQL assignments for inserted rows, in addition to the source values."""
        return {"inserted_at": timestamp_sql(now)}


@dataclass(frozen=True)
class ChangeFeed:
    """A feed of all source row versions, which may be out of order or contain duplicates.

    ``version`` is the version number column, and ``committed_at`` is when each became visible.
    """

    table: Table
    key: str
    version: str = "version_id"
    changed_at: str = "changed_at"
    committed_at: str = "committed_at"

    @property
    def order(self) -> tuple[str, str]:
        """The columns that order versions within a key."""
        return self.changed_at, self.version

    def usable(self, versions: DataFrame) -> DataFrame:
        """Return the versions with a non-null key and change time."""
        return versions.filter(
            F.col(self.key).isNotNull() & F.col(self.changed_at).isNotNull()
        )


def read_near(reader: TableReader, table: Table, keys: DataFrame) -> DataFrame:
    """Read a table, pruning by the single-column ``keys`` if the reader supports it."""
    return (
        reader.read_near(table, keys)
        if isinstance(reader, KeyPruningReader)
        else reader.read(table)
    )


def filter_by_keys(df: DataFrame, source: Source, keys: SizedFrame) -> DataFrame:
    """Return all source rows matching ``keys``, which may have duplicates. Deleted keys are omitted.

    If the keys are too large to broadcast, rows are prefiltered with a Bloom filter, so the
    shuffle for the exact join scales with the number of keys rather than the source size.
    """
    candidates = prefilter_by_keys(df, keys)
    if keys.fits_broadcast:
        return candidates
    if source.unique_key:
        return candidates.join(keys.rows.distinct(), source.key, "left_semi")
    return lookup_join(
        store(candidates).rows, store(keys.rows.distinct()), [source.key], "left_semi"
    )


def fetch_rows(reader: TableReader, source: Source, keys: SizedFrame) -> DataFrame:
    """Read a source with key pruning where supported, then apply :func:`filter_by_keys`."""
    return filter_by_keys(read_near(reader, source.table, keys.rows), source, keys)


def staged_rows(reader: TableReader, fact: Fact, keys: SizedFrame) -> DataFrame:
    """Compute the current fact values, including rollups, for the staged ``keys``."""
    df = fetch_rows(reader, fact.source, keys)
    for rollup in fact.rollups:
        children = read_near(
            reader, rollup.child.table, keys.rows.toDF(rollup.child.key)
        )
        children = children.withColumn(fact.key, F.col(rollup.child.key))
        aggregates = (
            F.expr(sql).alias(name) for name, sql in rollup.aggregates.items()
        )
        per_parent = (
            prefilter_by_keys(children, keys).groupBy(fact.key).agg(*aggregates)
        )
        df = df.join(per_parent, fact.key, "left")
        df = df.withColumns({name: F.zeroifnull(name) for name in rollup.aggregates})
    return df.select(fact.key, *fact.attributes)


def upsert_fact(
    target: DataFrame,
    delta: DataFrame,
    fact: Fact,
    now: datetime,
    within: SizedFrame | None = None,
) -> DataFrame:
    """Upsert ``delta`` into the fact table and return the result.

    Matched rows get the new updatable values, including nulls, and ``updated_at = now`` even if
    nothing changed. Unmatched delta rows are inserted in full, with ``inserted_at = now``.
    """
    delta = delta.select(fact.key, *fact.attributes)
    return upsert(
        target, delta, [fact.key], fact.on_match(now), fact.on_insert(now), within
    )


def affected_partitions(
    target: DataFrame, delta: DataFrame, fact: Fact, keys: SizedFrame
) -> DataFrame:
    """Return ``rows_updated`` and ``rows_inserted`` for each ``partition`` that a merge changes.

    An existing row stays in its partition even if the source values change, because facts are
    partitioned by frozen (insert-only) columns. Only new rows are placed by their incoming values.
    """
    partition_sql = fact.table.partitioning.expression
    existing = prefilter_by_keys(
        target.selectExpr(fact.key, f"{partition_sql} AS stored"), keys
    )
    incoming = delta.selectExpr(fact.key, f"{partition_sql} AS own")
    joined = incoming.join(existing, fact.key, "left")
    return joined.groupBy(F.expr("coalesce(stored, own) AS partition")).agg(
        F.expr("count(stored) AS rows_updated"),
        F.expr("count_if(stored IS NULL) AS rows_inserted"),
    )


def merge_outcomes(
    keys: SizedFrame, source_df: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Return each distinct staged key's post-merge fact row and action: GONE, UPDATE or INSERT."""
    (key,) = keys.rows.columns

    def flag_present_keys(df: DataFrame, flag: str) -> DataFrame:
        return prefilter_by_keys(df.selectExpr(key, f"true AS {flag}"), keys)

    action_sql = (
        f"CASE WHEN in_source IS NULL THEN '{GONE}' WHEN in_fact THEN '{UPDATE}' "
        f"ELSE '{INSERT}' END AS action"
    )
    return (
        keys.rows.dropna()
        .distinct()
        .join(flag_present_keys(source_df, "in_source"), key, "left")
        .join(flag_present_keys(before, "in_fact"), key, "left")
        .join(prefilter_by_keys(after, keys), key, "left")
        .selectExpr(*after.columns, action_sql)
    )


def with_merge_actions(
    after: DataFrame,
    before: DataFrame,
    source_df: DataFrame,
    fact: Fact,
    keys: SizedFrame,
) -> DataFrame:
    """Label every fact row with its action after merging ``keys``: INSERT, UPDATE or KEPT."""
    merged_keys = filter_by_keys(source_df.select(fact.key), fact.source, keys)
    existing_keys = prefilter_by_keys(
        before.selectExpr(fact.key, f"'{UPDATE}' AS action"), keys
    )
    actions = merged_keys.join(existing_keys, fact.key, "left").fillna(
        {"action": INSERT}
    )
    return after.join(actions, fact.key, "left").fillna({"action": KEPT})


def latest_versions(
    versions: DataFrame, feed: ChangeFeed, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from each key's latest version. Each task keeps one candidate per key."""
    latest = F.max_by(F.struct(*columns), F.struct(*feed.order)).alias("latest")
    return (
        feed.usable(versions).groupBy(feed.key).agg(latest).select(feed.key, "latest.*")
    )


def collapse_versions(versions: DataFrame, feed: ChangeFeed, fact: Fact) -> DataFrame:
    """Return one row per key, equivalent to loading all of its versions in order.

    Frozen columns come from the first version and updatable ones from the last. The change
    time and number of those two versions are appended, prefixed ``first_`` and ``last_``.
    """
    sort_key = F.struct(*feed.order)
    first_and_last = (
        feed.usable(versions)
        .groupBy(feed.key)
        .agg(
            F.min_by(F.struct(*feed.order, *fact.frozen), sort_key).alias("first"),
            F.max_by(F.struct(*feed.order, *fact.updatable), sort_key).alias("last"),
        )
    )
    return first_and_last.selectExpr(
        feed.key,
        *(
            f"{'last' if name in fact.updatable else 'first'}.{name}"
            for name in fact.attributes
        ),
        f"first.{feed.changed_at} AS first_changed_at",
        f"last.{feed.changed_at} AS last_changed_at",
        f"first.{feed.version} AS first_version",
        f"last.{feed.version} AS last_version",
    )


def fact_as_of(
    versions: DataFrame, feed: ChangeFeed, fact: Fact, as_of: datetime
) -> DataFrame:
    """Rebuild the fact from versions committed before ``as_of``, with each key's version count."""
    visible = feed.usable(versions).filter(
        f"{feed.committed_at} < {timestamp_sql(as_of)}"
    )
    # Count separately so that the distinct count shuffles only key and version, not full rows.
    counts = visible.groupBy(feed.key).agg(
        F.count_distinct(feed.version).alias("version_count")
    )
    collapsed = collapse_versions(visible, feed, fact).drop(
        "first_version", "last_version"
    )
    return collapsed.join(counts, feed.key)
