"""Test source mixing: hand-computed targets, sampling rates, and rounding to copy counts."""

import math
import random
from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_row_counts
from tests.llm.corpus import table
from tideload.llm import plans
from tideload.llm.mixing import (
    BANDS_PER_DOUBLING,
    weights_by_name,
    round_robin_weights,
    mix_sources,
    repeat_rows,
)

DOCS_SCHEMA = "doc_id bigint, source string, size bigint"
# Sorted by code point, the sources get weights 5, 2, 1, 5 and 2.
SOURCE_SIZES = {"B": 2_000, "a": 60_000, "b": 28_000, "é": 10_000, None: 20_000}
# B is capped immediately and é after one redistribution; the rest split the remaining 84,000.
TARGET_SIZES = {"B": 6_000, "a": 33_600, "b": 16_800, "é": 30_000, None: 33_600}


@pytest.fixture(scope="module")
def docs(spark):
    rng, rows = random.Random(6), []
    for source, remaining in SOURCE_SIZES.items():
        while remaining:
            size = min(remaining, int(rng.lognormvariate(3.5, 1)))
            rows.append((len(rows), source, size))
            remaining -= size
    return table(spark, DOCS_SCHEMA, rows).withColumns(
        {"key": F.lit("mine"), "target": F.lit("old")}
    )


@pytest.fixture(scope="module")
def mixed(docs):
    return mix_sources(docs, round_robin_weights([5, 2, 1]))


def test_sources_reach_targets_with_exponentially_tilted_rates(docs, mixed):
    rows = mixed.collect()
    assert len(rows) == docs.count() and {row.key for row in rows} == {"mine"}
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3 for row in rows
    )
    for source, target in TARGET_SIZES.items():
        source_rows = [row for row in rows if row.source == source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (SOURCE_SIZES[source], target)
        }
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=2e-4
        )
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert sampled_size == target
        size_rate_pairs = sorted(
            (row.size, row.rate) for row in source_rows if row.size and row.rate < 3
        )
        for _, band in groupby(
            size_rate_pairs, lambda pair: int(BANDS_PER_DOUBLING * math.log2(pair[0]))
        ):
            tilts = [math.log(rate) / size for size, rate in band]
            assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_preserves_proportions_of_long_and_short_documents(mixed):
    by_length = mixed.filter("source = 'b'").groupBy(F.col("size") >= 128)
    mean_rates = by_length.agg(
        F.expr("sum(rate * size) / sum(size)"), F.expr("avg(copies)")
    ).collect()
    assert [row[1] for row in mean_rates] == pytest.approx([0.6, 0.6], rel=1e-3)
    assert [row[2] for row in mean_rates] == pytest.approx([0.6, 0.6], abs=0.15)


def test_rounding_error_matches_exhaustive_search_for_small_sources(spark, data_dir):
    by_source = defaultdict(list)
    for row in plans.source_mix(spark, str(data_dir / "sf0.001")).collect():
        by_source[row.source_size, row.target].append(row)
    for (_, target), rows in by_source.items():
        totals = {0}
        for row in rows:
            choices = {
                row.size * round_fn(row.rate) for round_fn in (math.floor, math.ceil)
            }
            totals = {total + choice for total in totals for choice in choices}
        min_error = min(abs(total - target) for total in totals)
        assert abs(sum(row.taken for row in rows) - target) == pytest.approx(min_error)


def test_result_is_independent_of_partitioning_and_broadcast_joins(
    docs, mixed, no_broadcast
):
    assert collect_row_counts(
        mix_sources(docs.repartition(7), round_robin_weights([5, 2, 1]))
    ) == collect_row_counts(mixed)


def test_repeats_rows_by_copy_count(mixed):
    assert collect_row_counts(repeat_rows(mixed)) == {
        row: row[-1] for row in collect_row_counts(mixed) if row[-1]
    }


def test_handles_edge_case_rows_with_named_weights(spark):
    rows = [(1, "empty", None), (2, "empty", -4), (3, "unnamed", 50), (4, None, 10**6)]
    rows += [(5, None, 1), (6, None, 0), (None, "twins", 10), (None, "twins", 10)]
    weights = weights_by_name({"empty": 1, "twins": 4, None: 0.25})
    mixed_df = mix_sources(table(spark, DOCS_SCHEMA, rows), weights, budget=2_000_061)
    assert collect_row_counts(mixed_df, "doc_id", "target", "copies") == {
        (1, 0, 0): 1,
        (2, 0, 0): 1,
        (3, 0, 0): 1,
        (4, 2_000_001, 2): 1,
        (5, 2_000_001, 1): 1,
        (6, 2_000_001, 1): 1,
        (None, 60, 3): 2,
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_sources(table(spark, DOCS_SCHEMA, []), round_robin_weights([1])).collect()
        == []
    )
