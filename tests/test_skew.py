"""Tests that skew-aware operators match Python references and split hot keys evenly."""

import json
import random
import statistics
from bisect import bisect_right
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import collect_row_counts
from tests.helpers import configured, create_df, get_query_plan
from tideload.operators.joins import lookup_join, measure_size, store
from tideload.operators.ordered import (
    WindowFrame,
    RunningAggregate,
    lookup_as_of,
    with_running_aggregates,
    with_median,
)
from tideload.operators.search import SortedPoints
from tideload.operators.skew import detect_skew

COLUMNS = {"key": "string", "place": "bigint", "value": "bigint"}
WINDOW_FRAME_PREDICATES = {
    WindowFrame.BEFORE: lambda other, current: other < current,
    WindowFrame.THROUGH: lambda other, current: other <= current,
    WindowFrame.AFTER: lambda other, current: other > current,
    WindowFrame.WHOLE: lambda other, current: True,
}
REFERENCE_AGGREGATES = {
    "sum": sum,
    "min": lambda values: min(values, default=None),
    "max": lambda values: max(values, default=None),
}


def generate_skewed_rows(
    seed: int, num_rows: int, hot_keys: tuple = ("hot", None)
) -> list[tuple]:
    rng = random.Random(seed)
    keys = [*hot_keys * 20, *map(str, range(20))]
    positions = rng.sample(range(-(2**61), 2**61), num_rows)
    return [
        (rng.choice(keys), position, rng.choice([None, *range(-5, 40)]))
        for position in positions
    ]


@given(seed=st.integers(), size=st.sampled_from([300, 10, 80, 900, 0]))
def test_running_aggregates_match_reference(spark, seed, size):
    rows = generate_skewed_rows(seed, size)
    agg_specs = [
        (function, frame) for function in REFERENCE_AGGREGATES for frame in WindowFrame
    ]

    def compute_expected_row(row: tuple) -> tuple:
        group = [other for other in rows if other[0] == row[0] and other[2] is not None]
        return row + tuple(
            REFERENCE_AGGREGATES[name](
                value
                for _, position, value in group
                if WINDOW_FRAME_PREDICATES[frame](position, row[1])
            )
            for name, frame in agg_specs
        )

    aggregates = {
        name + frame.name: RunningAggregate(name, F.col("value"), frame)
        for name, frame in agg_specs
    }
    result_df = with_running_aggregates(
        store(create_df(spark, COLUMNS, rows)), ["key"], ["place"], **aggregates
    )
    assert collect_row_counts(result_df) == Counter(map(compute_expected_row, rows))


@given(
    seed=st.integers(),
    size=st.sampled_from([301, 12, 100]),
    least=st.sampled_from([1, 3, 200]),
)
def test_medians_match_reference(spark, seed, size, least):
    rows = generate_skewed_rows(seed, size, hot_keys=("hot", "warm"))

    def compute_median(key: str) -> float | None:
        values = [
            value for row_key, _, value in rows if row_key == key and value is not None
        ]
        return statistics.median(values) if len(values) >= least else None

    input_df = store(create_df(spark, COLUMNS, rows)).rows
    skew = detect_skew(input_df, ["key"])
    result_df = with_median(input_df, ["key"], F.col("value"), "median", skew, least)
    assert collect_row_counts(result_df) == Counter(
        (*row, compute_median(row[0])) for row in rows
    )


@pytest.mark.parametrize(
    "ascending", [[], [3], [1, 3, 3, 5], range(9), range(-20_000, 5)]
)
def test_binary_search(spark, ascending):
    encoded = [json.dumps({"id": point}) for point in ascending]
    points = SortedPoints.decode(encoded, spark.range(1).schema)
    result_df = points.count_up_to(
        spark.range(-1, 10), F.col("id"), "found", "id"
    ).filter("found >= 0")
    expected = {value: bisect_right(ascending, value) for value in range(-1, 10)}
    assert dict(result_df.collect()) == expected


@pytest.mark.parametrize("literal_steps", [100, 4, 0])
def test_as_of_lookup_returns_latest_step_at_or_before_key(
    spark, monkeypatch, literal_steps
):
    monkeypatch.setattr("tideload.operators.ordered.MAX_LITERAL_STEPS", literal_steps)
    steps = [(5, None), (10, 1), (15, 1), (20, None), (21, 3), (50, 2)]
    df = spark.range(400).selectExpr(
        "id DIV 10 AS ten_alike", "if(id < 200, 21, id - 200) AS at"
    )

    def get_expected_level(as_of: int) -> int | None:
        return [None, *(value for start, value in steps if start <= as_of)][-1]

    lookup_table = store(
        create_df(spark, {"start": "bigint", "level": "bigint"}, steps)
    )
    result_rows = lookup_as_of(df, "at", lookup_table).collect()
    assert len(result_rows) == 400
    assert all(row.level == get_expected_level(row.at) for row in result_rows)


@pytest.fixture
def a_third_hot(spark):
    """Return a DataFrame whose hot key has clustered sort values and one extreme outlier."""
    return spark.range(300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "if(id = 0, 9000000000000, id) AS place"
    )


def test_only_hot_keys_are_split_into_small_blocks(a_third_hot):
    skew = detect_skew(a_third_hot, ["key"], ["place"])
    hot_df = skew.with_block(a_third_hot.filter(skew.is_hot), "block")
    block_counts = hot_df.groupBy("key", "block").count().collect()
    assert {row.key for row in block_counts} == {-1}
    assert max(row["count"] for row in block_counts) < 300_000 / 12


def test_detects_no_skew_for_uniform_keys(spark):
    assert detect_skew(spark.range(100_000), ["id"]) is None


def test_shuffle_lookup_join_distributes_duplicate_rows_across_partitions(
    spark, a_third_hot, no_broadcast
):
    lookup_table = measure_size(
        spark.range(-1, 300_000).selectExpr("id AS key", "id * 2 AS doubled")
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(
            a_third_hot.select("key"), lookup_table, ["key"]
        ).filter("doubled = key * 2")
        by_partition = joined_df.groupBy(F.spark_partition_id())
        _, row_counts, hot_row_counts = zip(
            *by_partition.agg(F.count("*"), F.count_if(joined_df.key < 0)).collect()
        )
    assert sum(row_counts) == 300_000
    assert max(hot_row_counts) < sum(hot_row_counts) / 2


def test_string_size_counts_toward_broadcast_limit(spark):
    df = spark.range(100).selectExpr(
        "id", "struct(repeat('x', 1000) AS text) AS nested"
    )
    with configured(spark, {"spark.tideload.broadcastLimit": "50k"}):
        lookup_table = store(df)
        assert not lookup_table.fits_broadcast
        assert lookup_table.select("id").fits_broadcast
        assert "BroadcastHashJoin" in get_query_plan(
            lookup_join(df, lookup_table.select("id"), ["id"])
        )
