"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Among all document sampling rates that satisfy the token constraints, choose those with the lowest
relative entropy (KL divergence) from using each document once. The rates are exponentially tilted,

    rate = min(max_copies, exp(tilt * size)),

with one Lagrange multiplier ``tilt`` per constraint, found by minimising the convex dual with
Newton's method. A single constraint per source would meet its target with only the longest
documents, so each length band has its own constraint and keeps its share of the source's tokens.

No table is collected to the driver, including the per-source table.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideload.llm.batches import Columns, append_computed
from tideload.llm.rows import extend
from tideload.operators.joins import SizedFrame, lookup_join, store
from tideload.operators.ordered import (
    WindowFrame,
    RunningAggregate,
    with_running_aggregates,
)

BANDS_PER_DOUBLING = 4
BAND_KEYS = ["key", "band"]
# Newton's method converges when every band's error is within TOLERANCE * max(target, 1 token).
TOLERANCE = 1e-4
MAX_ITERATIONS = 100
# Number of sampling decisions on each side of a source's cutoff that may be flipped to hit its
# target. The search is exhaustive as long as their total token count fits within the step limit.
ROUNDING_SEARCH_RADIUS = 32
ROUNDING_SEARCH_STEPS = 1 << 16
MIX_COLUMNS = ("source_size", "target", "rate", "copies")

# Adds a ``weight`` column to a table with one row per ``source`` and ``key`` as its sort key.
SourceWeightFn = Callable[[SizedFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> SourceWeightFn:
    """Assign weights by source name, using ``default`` for unlisted sources."""
    map_args = (
        F.lit(value)
        for item in weights.items()
        if item[0] is not None
        for value in item
    )
    mapped_weight = F.try_element_at(
        F.create_map(*map_args).cast("map<string, double>"), F.col("source")
    )
    weight = F.when(F.col("source").isNull(), weights.get(None)).otherwise(
        mapped_weight
    )
    return lambda sources: sources.rows.withColumn(
        "weight", F.coalesce(weight, F.lit(default))
    )


def round_robin_weights(weights: Sequence[float]) -> SourceWeightFn:
    """Assign weights round-robin to sources sorted by code point, nulls last."""
    rank = RunningAggregate("sum", F.lit(1), WindowFrame.BEFORE)
    weight = F.lit(list(weights))[(F.col("rank") % len(weights)).cast("int")]
    return lambda sources: with_running_aggregates(
        sources, [], ["key"], rank=rank
    ).withColumn("weight", weight)


def mix_sources(
    docs: DataFrame,
    weight_fn: SourceWeightFn,
    size: str = "size",
    budget: int | None = None,
    max_copies: int = 3,
    source: str = "source",
    id_column: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Append ``source_size``, the source's ``target``, and each row's ``rate`` and ``copies``.

    The token ``budget`` (default: the corpus total) is allocated by weight. Each target is capped
    at ``max_copies`` times the source size, and the excess is redistributed to the other sources.
    Each document gets ``floor(rate)`` copies. Seeded sampling that favours large fractional rates
    then gives documents one extra copy until the source is within half a document of its target.
    Finally, some decisions near that cutoff are flipped to close the gap, exactly if document
    sizes allow. Results are deterministic regardless of partitioning.

    Null is treated as a separate source, and null or negative sizes count as 0. Such empty
    documents get one copy unless their source's target is 0. Rows with the same id (including
    null) and size are all counted and share a sampling decision. Existing columns with the output
    names are replaced. Empty input returns an empty DataFrame.
    """
    if max_copies < 1:
        raise ValueError("max_copies must be positive")
    source_name = F.col(source).cast("string")
    token_count = F.greatest(F.col(size).cast("bigint"), F.lit(0))
    random_bits = F.shiftrightunsigned(
        F.xxhash64(id_column, token_count, F.lit(seed)), 12
    )
    inputs = {
        "key": F.coalesce(F.concat(F.lit("0"), source_name), F.lit("1")),
        "size": token_count,
        "band": F.floor(
            BANDS_PER_DOUBLING * F.log2(F.greatest(token_count, F.lit(0.5)))
        ),
        "luck": (random_bits + 0.5) / 2**52,
    }
    doc_sizes = store(
        docs.select(*(column.alias(name) for name, column in inputs.items()))
    ).rows
    # Same-size documents in a source share a rate, so Newton's method only needs their counts.
    histogram = store(doc_sizes.groupBy(*BAND_KEYS, "size").count()).rows
    targets = _allocate_token_budget(
        weight_fn(_aggregate_sources(histogram)), budget, max_copies
    )
    tilts = _solve_dual(histogram, targets, max_copies)
    cutoffs = store(_sampling_cutoffs(doc_sizes, tilts, max_copies))

    def add_mix_columns(staged: DataFrame) -> DataFrame:
        prioritised = lookup_join(
            _with_sampling_priority(lookup_join(staged, tilts, BAND_KEYS), max_copies),
            cutoffs,
            ["key"],
        )
        has_extra_copy = "(priority <= cutoff IS TRUE) != (array_contains(reversed, priority) IS TRUE)"
        return prioritised.withColumn(
            "copies", F.expr(f"int(floor(rate)) + int({has_extra_copy})")
        )

    return extend(docs, inputs, add_mix_columns, MIX_COLUMNS)


def repeat_rows(df: DataFrame, copies: str = "copies") -> DataFrame:
    """Repeat each row the number of times given by its ``copies`` column."""
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return extend(
        df,
        {"copies": F.col(copies)},
        lambda staged: staged.select("*", exploded_copies),
    )


def _aggregate_sources(histogram: DataFrame) -> SizedFrame:
    sources = histogram.groupBy("key").agg(F.expr("sum(size * count) AS source_size"))
    return store(
        sources.withColumn("source", F.expr("if(key = '1', NULL, substr(key, 2))"))
    )


def _allocate_token_budget(
    weighted_sources: DataFrame, budget: int | None, max_copies: int
) -> DataFrame:
    """Allocate by water-filling: raise tokens per unit weight until uncapped sources use the budget."""
    sources = store(
        weighted_sources,
        tokens=F.zeroifnull(F.sum("source_size")),
        least=F.min("weight"),
    )
    if (sources.metrics["least"] or 0) < 0:
        raise ValueError("weights must not be negative")
    budget = sources.metrics["tokens"] if budget is None else budget
    weight = F.col("weight")
    cap = F.col("source_size") * max_copies
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        capped_tokens, uncapped_weight = sources.rows.agg(
            F.sum(F.when(is_capped, cap).otherwise(0)),
            _exact_sum(F.when(~is_capped, weight), 18),
        ).first()
        if not uncapped_weight or (budget - capped_tokens) / uncapped_weight <= level:
            return sources.rows.withColumn(
                "target", F.least(weight * level, cap).cast("double")
            )
        level = (budget - capped_tokens) / uncapped_weight


def _solve_dual(
    histogram: DataFrame, targets: DataFrame, max_copies: int
) -> SizedFrame:
    """Solve for each band's ``tilt`` with Newton's method, aggregating the derivatives in Spark.

    ``low`` and ``high`` bracket the solution; a step outside the bracket falls back to bisection.
    """
    bands = histogram.groupBy(*BAND_KEYS).agg(
        F.expr("sum(size * count) AS band_size"),
        _exact_sum(F.expr("double(size) * size * count")).alias("squares"),
        F.expr("greatest(min(size), 1) AS smallest"),
        F.expr("greatest(max(size), 1) AS largest"),
    )
    initial_state = bands.join(targets, "key").selectExpr(
        *BAND_KEYS,
        "source_size",
        "target",
        "zeroifnull(try_divide(target, source_size)) * band_size AS due",
        "zeroifnull(ln(try_divide(target, source_size))) AS growth",
        "least(growth / smallest, growth / largest) AS low",
        "greatest(growth / smallest, growth / largest) AS high",
        f"target >= {max_copies} * source_size AS is_full",
        "if(is_full, 2 * high, zeroifnull(try_divide(growth * band_size, squares))) AS tilt",
    )
    state = store(initial_state.drop("growth", "is_full"))
    rate = _sampling_rate(max_copies)
    expected_tokens = F.col("count") * F.col("size") * rate
    curvature = F.when(rate < max_copies, expected_tokens * F.col("size"))
    for _ in range(MAX_ITERATIONS):
        derivatives = lookup_join(histogram, state, BAND_KEYS).groupBy(
            *state.rows.columns
        )
        derivatives = derivatives.agg(
            (_exact_sum(expected_tokens) - F.col("due")).alias("gradient"),
            _exact_sum(curvature).alias("curvature"),
        )
        updated = derivatives.withColumns(
            {
                "unsolved": F.expr(f"abs(gradient) > {TOLERANCE} * greatest(due, 1)"),
                "newton": F.expr("tilt - try_divide(gradient, curvature)"),
                "low": F.expr("if(gradient < 0, tilt, low)"),
                "high": F.expr("if(gradient > 0, tilt, high)"),
            }
        )
        next_tilt = (
            "if(newton > low AND newton < high, newton, sign(high) * sqrt(low * high))"
        )
        updated = updated.withColumn("tilt", F.expr(f"if(unsolved, {next_tilt}, tilt)"))
        stored = store(
            updated.select(*state.rows.columns, "unsolved"), left=F.count_if("unsolved")
        )
        state = stored.select(*state.rows.columns)
        if not state.metrics["left"]:
            return state.select(*BAND_KEYS, "source_size", "target", "tilt")
    raise ArithmeticError(f"the mix did not converge in {MAX_ITERATIONS} steps")


def _sampling_cutoffs(
    doc_sizes: DataFrame, tilts: SizedFrame, max_copies: int
) -> DataFrame:
    """Return each source's priority cutoff for an extra copy and its ``reversed`` priorities."""
    prioritised = _with_sampling_priority(
        lookup_join(doc_sizes, tilts, BAND_KEYS), max_copies
    )
    sampling_units = prioritised.groupBy("key", "target", "priority").agg(
        F.sum("size").alias("size"), F.expr("sum(size * floor(rate))").alias("certain")
    )
    is_eligible = F.col("priority").isNotNull()
    ranked = with_running_aggregates(
        store(sampling_units),
        ["key"],
        ["priority"],
        rank=RunningAggregate("sum", is_eligible.cast("int"), WindowFrame.BEFORE),
        ahead=RunningAggregate(
            "sum", F.when(is_eligible, F.col("size")), WindowFrame.BEFORE
        ),
        all_certain=RunningAggregate("sum", F.col("certain"), WindowFrame.WHOLE),
    )
    is_selected = F.expr("all_certain + ahead + size / 2 <= target")
    ranked = store(ranked.filter(is_eligible).withColumn("wins", is_selected)).rows
    cutoffs = ranked.groupBy("key").agg(
        F.expr("max(if(wins, priority, NULL)) AS cutoff"),
        F.expr("count_if(wins) - 0.5 AS edge"),
        F.expr("max(target - all_certain) - sum(if(wins, size, 0)) AS gap"),
    )
    near_cutoff = lookup_join(ranked, store(cutoffs), ["key"]).filter(
        f"abs(rank - edge) < {ROUNDING_SEARCH_RADIUS}"
    )
    candidate_expr = "struct(abs(rank - edge) AS distance, priority, if(wins, -size, size) AS change)"
    nearest_first = F.sort_array(F.collect_list(F.expr(candidate_expr))).alias("lots")
    candidates = near_cutoff.groupBy("key", "cutoff", "gap").agg(nearest_first)
    candidates = candidates.select(
        "key", "cutoff", "gap", "lots.priority", "lots.change"
    )

    def select_reversals(
        priorities: pa.Array, changes: pa.Array, gaps: pa.Array
    ) -> Columns:
        subsets = map(closest_subset, changes.to_pylist(), gaps.to_pylist())
        return [
            [
                [values[i] for i in subset]
                for values, subset in zip(priorities.to_pylist(), subsets)
            ]
        ]

    schema = pa.schema({"reversed": pa.list_(pa.float64())})
    return append_computed(
        candidates, ["priority", "change", "gap"], select_reversals, schema
    )


def closest_subset(changes: Sequence[int], gap: float) -> list[int]:
    """Return the indices of the subset of ``changes`` (at most 64) whose sum is closest to ``gap``.

    Later changes are only tried if earlier ones cannot close the gap. Partial sums are bucketed,
    and only the sum closest to ``gap`` is kept in each bucket.
    """
    bucket_width = sum(map(abs, changes)) // ROUNDING_SEARCH_STEPS + 1
    sums, subsets = np.zeros(1, np.int64), np.zeros(1, np.uint64)
    for position, change in enumerate(changes):
        if abs(sums[0] - gap) <= 0.5:
            break
        sums, subsets = (
            np.r_[sums, sums + change],
            np.r_[subsets, subsets | 1 << position],
        )
        by_distance = np.argsort(np.abs(sums - gap), kind="stable")
        best_indices = by_distance[
            np.sort(np.unique(sums[by_distance] // bucket_width, return_index=True)[1])
        ]
        sums, subsets = sums[best_indices], subsets[best_indices]
    return [
        position for position in range(len(changes)) if int(subsets[0]) >> position & 1
    ]


def _with_sampling_priority(df: DataFrame, max_copies: int) -> DataFrame:
    """Add ``rate`` and a Pareto sampling ``priority`` for its fractional part (null if none)."""
    priority = F.expr("luck / (1 - luck) * try_divide(1 - rate % 1, rate % 1)")
    return df.withColumn("rate", _sampling_rate(max_copies)).withColumn(
        "priority", priority
    )


def _sampling_rate(max_copies: int) -> Column:
    exponent = F.col("tilt") * F.col("size")
    capped = F.when(F.col("target") == 0, 0.0).when(
        exponent >= math.log(max_copies), max_copies
    )
    return capped.otherwise(F.exp(exponent))


def _exact_sum(values: Column, scale: int = 9) -> Column:
    """Sum as decimals so that, unlike with doubles, the result does not depend on row order."""
    return F.sum(values.cast(f"decimal(38, {scale})")).cast("double")
