"""Skew-tolerant window aggregates and as-of lookups.

A plain window sends each group to one task. Here a hot group is split into ordered blocks: each
block runs its own window and is then joined to one row that aggregates the other blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tideload.operators.joins import SizedFrame, lookup_join, store
from tideload.operators.search import SortedPoints, encode_point
from tideload.operators.skew import SkewInfo, detect_skew

MAX_LITERAL_STEPS = 20_000
LOT = 1 << 20


class WindowFrame(Enum):
    """The rows of a group that an aggregate covers, relative to the current row."""

    BEFORE = auto()
    THROUGH = auto()
    AFTER = auto()
    WHOLE = auto()


@dataclass(frozen=True)
class RunningAggregate:
    """A ``sum``, ``min`` or ``max`` over a window frame. Nulls are ignored; an empty sum is 0.

    Set ``rising`` if the value is never null and increases with the sort order. The preceding max
    and the following min then reduce to ``lag`` and ``lead``, which share a single sort.
    """

    function: str
    value: Column
    reach: WindowFrame
    rising: bool = False

    def aggregate(self, values: Column) -> Column:
        return F.call_function(self.function, values)

    def within(self, partition_cols: Sequence[str], order: Sequence[str]) -> Column:
        """Build the window expression. Each partition of ``partition_cols`` runs in one task."""
        offset_functions = {
            ("max", WindowFrame.BEFORE): F.lag,
            ("min", WindowFrame.AFTER): F.lead,
        }
        if self.rising and (
            offset_function := offset_functions.get((self.function, self.reach))
        ):
            return offset_function(self.value).over(
                Window.partitionBy(*partition_cols).orderBy(*order)
            )
        return self.aggregate(self.value).over(
            _build_window_spec(partition_cols, order, self.reach)
        )

    def combine(self, *partials: Column) -> Column:
        """Merge partial aggregates computed over disjoint row ranges."""
        if self.function == "sum":
            first, *rest = map(F.zeroifnull, partials)
            return sum(rest, first)
        if len(partials) == 1:
            return partials[0]
        return F.least(*partials) if self.function == "min" else F.greatest(*partials)


@dataclass(frozen=True)
class BlockedRows:
    """Rows with a ``_block`` column if ``skew`` is set; otherwise no group needs splitting."""

    rows: DataFrame
    skew: SkewInfo | None


def split_hot_groups(
    rows: DataFrame | SizedFrame, keys: Sequence[str], order: Sequence[str]
) -> BlockedRows:
    """Split the hot groups of ``keys`` into blocks by ranges of the ``order`` columns."""
    rows, row_count = (
        (rows.rows, rows.count) if isinstance(rows, SizedFrame) else (rows, None)
    )
    skew = detect_skew(rows, keys, order, row_count)
    return BlockedRows(skew.with_block(rows, "_block") if skew else rows, skew)


def with_running_aggregates(
    rows: DataFrame | SizedFrame | BlockedRows,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates partitioned by ``keys``, or over all rows if ``keys`` is empty.

    ``order`` should have no ties. The input is read several times, so :func:`store` it first if it
    is expensive to compute. Input from :func:`split_hot_groups` keeps its ``_block`` column, so a
    later call on a subset of it needs no extra sampling or shuffle.
    """
    if not isinstance(rows, BlockedRows):
        return with_running_aggregates(
            split_hot_groups(rows, keys, order), keys, order, **columns
        ).drop("_block")
    rows, skew = rows.rows, rows.skew
    partition_cols = [*keys, "_block"] if skew else keys
    local_aggs = {
        name: agg.within(partition_cols, order) for name, agg in columns.items()
    }
    if skew is None:
        return rows.withColumns(
            {
                name: columns[name].combine(partial)
                for name, partial in local_aggs.items()
            }
        )

    # Safe to broadcast: at most two rows per block boundary, regardless of the input size.
    other_blocks_df = F.broadcast(_aggregate_other_blocks(rows, keys, skew, columns))
    return (
        rows.withColumns(local_aggs)
        .join(
            other_blocks_df, F.struct(*partition_cols) == F.col("_carried_to"), "left"
        )
        .select(
            *rows.columns,
            *(
                agg.combine(F.col(name), F.col(f"_carried_{name}")).alias(name)
                for name, agg in columns.items()
            ),
        )
    )


def with_median(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column,
    output_col: str,
    skew: SkewInfo | None,
    min_values: int = 1,
) -> DataFrame:
    """Add each group's exact median, or null if it has fewer than ``min_values`` non-null values.

    Non-skewed groups use a window. Hot groups, as identified by ``skew``, are reduced to value
    counts and their median is found by rank, so no single task holds all of their values.
    """
    window = Window.partitionBy(*keys)
    has_min_values = F.count(value).over(window) >= min_values
    window_median = F.when(has_min_values, F.percentile(value, 0.5).over(window))
    if skew is None:
        return rows.withColumn(output_col, window_median)

    hot_df = rows.filter(skew.is_hot)
    frequency = F.col("count")
    ranked_df = with_running_aggregates(
        store(
            hot_df.filter(value.isNotNull())
            .groupBy(*keys, value.alias("value"))
            .count()
        ),
        keys,
        ["value"],
        last_rank=RunningAggregate("sum", frequency, WindowFrame.THROUGH),
        size=RunningAggregate("sum", frequency, WindowFrame.WHOLE),
    )
    middle_values_df = ranked_df.filter(
        f"size >= {min_values} AND size BETWEEN 2 * (last_rank - count) AND 2 * last_rank"
    )
    medians = store(
        middle_values_df.groupBy(*keys).agg(
            F.avg("value").cast("double").alias(output_col)
        )
    )
    non_skewed_df = rows.filter(~skew.is_hot).withColumn(output_col, window_median)
    return non_skewed_df.unionByName(lookup_join(hot_df, medians, keys))


def lookup_as_of(rows: DataFrame, as_of_col: str, steps: SizedFrame) -> DataFrame:
    """Add the value of the latest step that starts at or before each row's ``as_of_col``.

    ``steps`` has two columns: a unique start and a value. A small lookup uses a binary search with
    no shuffle. A larger one is unioned with the input and sorted; duplicate rows cannot be split
    across blocks, so they are collapsed to one row with a count and expanded afterwards. Both
    strategies give the same result, which is cheap to read more than once.
    """
    start_col, value_col = steps.rows.columns
    step = F.struct(start_col, value_col)
    if steps.count > MAX_LITERAL_STEPS:
        lagged_df = with_running_aggregates(
            steps,
            [],
            [start_col],
            previous=RunningAggregate("max", step, WindowFrame.BEFORE),
        )
        steps = store(
            lagged_df.filter(f"NOT previous.{value_col} <=> {value_col}").drop(
                "previous"
            )
        )

    if steps.fits_broadcast and steps.count <= MAX_LITERAL_STEPS:
        sorted_steps = sorted(
            steps.rows.select(start_col, encode_point(step)).collect()
        )
        points = SortedPoints.decode(
            [point for _, point in sorted_steps], steps.rows.schema
        )
        matched = points.count_up_to(rows, F.col(as_of_col), "_passed", field=start_col)
        matched_value = F.get(points.array, F.col("_passed") - 1)[value_col]
        return matched.select(*rows.columns, matched_value.alias(value_col))

    steps_df = steps.rows.select(F.col(start_col).alias(as_of_col), step.alias("_step"))
    deduplicated = store(rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies")))
    combined_df = deduplicated.rows.unionByName(steps_df, allowMissingColumns=True)
    combined_df = combined_df.withColumn("_is_row", F.col("_step").isNull())
    latest_step = RunningAggregate("max", F.col("_step"), WindowFrame.THROUGH)
    tiebreak_cols = [name for name in rows.columns if name != as_of_col]
    filled_df = with_running_aggregates(
        combined_df, [], [as_of_col, "_is_row", *tiebreak_cols], _latest=latest_step
    )
    matched = store(
        filled_df.filter("_is_row").select(
            *rows.columns, f"_latest.{value_col}", "_copies"
        )
    )
    return _replicate_rows(matched.rows).select(*rows.columns, value_col)


def _replicate_rows(counts_df: DataFrame) -> DataFrame:
    """Repeat each row ``_copies`` times, exploding in two steps to limit the array size."""
    chunks_df = counts_df.selectExpr(
        "*", f"explode(sequence(0, _copies - 1, {LOT})) AS _done"
    )
    return chunks_df.selectExpr(
        "*", f"explode(sequence(1, least(_copies - _done, {LOT}))) AS _copy"
    )


def _build_window_spec(
    partition_cols: Sequence[str], order: Sequence[str], frame: WindowFrame
) -> WindowSpec:
    window = Window.partitionBy(*partition_cols)
    if frame is WindowFrame.AFTER:
        # Reverse the sort: a growing frame takes one pass, a shrinking one takes quadratic time.
        return window.orderBy(*map(F.desc, order)).rowsBetween(
            Window.unboundedPreceding, -1
        )
    frame_end = {
        WindowFrame.BEFORE: -1,
        WindowFrame.THROUGH: 0,
        WindowFrame.WHOLE: Window.unboundedFollowing,
    }[frame]
    return window.orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)


def _aggregate_other_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    skew: SkewInfo,
    columns: dict[str, RunningAggregate],
) -> DataFrame:
    """For each block of a hot group, aggregate the other blocks within the window frame."""
    block_totals_df = (
        rows.filter(skew.is_hot)
        .groupBy(*keys, "_block")
        .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in columns.items()))
    )
    block_frames = {
        WindowFrame.BEFORE: [WindowFrame.BEFORE],
        WindowFrame.THROUGH: [WindowFrame.BEFORE],
        WindowFrame.AFTER: [WindowFrame.AFTER],
        WindowFrame.WHOLE: [WindowFrame.BEFORE, WindowFrame.AFTER],
    }

    def build_cross_block_aggregate(name: str, agg: RunningAggregate) -> Column:
        total = agg.aggregate(F.col(name))
        partials = (
            total.over(_build_window_spec(keys, ["_block"], frame))
            for frame in block_frames[agg.reach]
        )
        return agg.combine(*partials).alias(f"_carried_{name}")

    return block_totals_df.select(
        F.struct(*keys, "_block").alias("_carried_to"),
        *(build_cross_block_aggregate(name, agg) for name, agg in columns.items()),
    )
