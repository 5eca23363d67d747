"""Tests for Bloom prefiltering, which reduces shuffle when join keys are too many to broadcast."""

from decimal import Decimal

import pytest

from tests.comparing import collect_row_counts
from tests.helpers import configured, count_shuffled_rows
from tideload.insurance import (
    CLAIM_ACTIVITIES,
    CLAIM_FACT,
    CLAIMS,
    HOLDER_SOURCE,
    POLICY_SOURCE,
)
from tideload.operators.bloom import BloomFilterSpec
from tideload.operators.facts import filter_by_keys, staged_rows
from tideload.operators.joins import (
    prefilter_by_keys,
    split_by_prefilter,
    store,
    anti_join_keys,
)
from tideload.sources.tables import ParquetTables

pytestmark = pytest.mark.usefixtures("no_broadcast")

KEYS = {
    "numbers": ["id * 7 - 3000000000 AS key"],
    "texts": ["concat('claim é ', id) AS key"],
    "times": ["TIMESTAMP_NTZ '2025-03-30' + make_dt_interval(0, 0, 0, id) AS key"],
    "pairs": ["string(id % 3) AS kind", "id DIV 3 AS number"],
}


@pytest.mark.parametrize("columns", KEYS.values(), ids=KEYS)
def test_filter_has_no_false_negatives_and_few_false_positives(spark, columns):
    source_df = spark.range(60_000).selectExpr("id", *columns)
    keys = store(source_df.filter("id < 10000").drop("id"))
    candidate_counts, rejected_counts = (
        collect_row_counts(split_df.selectExpr("id < 10000"))
        for split_df in split_by_prefilter(source_df, keys)
    )
    assert (
        candidate_counts[True,] == 10_000 and candidate_counts[False,] < 0.01 * 50_000
    )
    assert rejected_counts == {(False,): 50_000 - candidate_counts[False,]}


def test_filter_respects_size_limit(spark):
    max_bytes = 1 << 27
    specs = [
        BloomFilterSpec.within(["key"], 10**exponent, max_bytes)
        for exponent in (0, 6, 8, 9)
    ]
    assert [spec and 8 * spec.words for spec in specs] == [
        1024,
        2_000_896,
        max_bytes,
        None,
    ]
    with configured(spark, {"spark.tideload.filterLimit": "8k"}):
        source_df = spark.range(10**5)
        near_capacity_df, over_capacity_df = (
            prefilter_by_keys(source_df, store(spark.range(n)))
            for n in (16_000, 17_000)
        )
    assert (
        16_000 < near_capacity_df.count() < 33_000 and over_capacity_df.count() == 10**5
    )


def test_key_type_mismatch_does_not_drop_rows(spark):
    keys = store(spark.range(100).selectExpr("int(id) AS policy_id"))
    assert (
        filter_by_keys(spark.range(1000).toDF("policy_id"), POLICY_SOURCE, keys).count()
        == 100
    )


def test_matches_exactly_with_null_duplicate_and_skewed_keys(spark):
    source_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 7, nullif(id, 1)) AS holder_id"
    )
    keys = store(spark.sql("VALUES 7L, 7L, 8L, -5L, NULL").toDF("holder_id"))
    assert collect_row_counts(filter_by_keys(source_df, HOLDER_SOURCE, keys)) == {
        (7,): 10_001,
        (8,): 1,
    }
    assert anti_join_keys(source_df, keys).count() == 30_000 - 10_002
    assert prefilter_by_keys(source_df, store(keys.rows.limit(0))).count() == 0


def test_shuffle_size_scales_with_staged_keys_not_source_size(spark, tmp_path):
    claim_no_expr = "concat('C', id % 200000) AS claim_no"
    tables = ParquetTables(spark, str(tmp_path))
    spark.range(200_000).selectExpr(claim_no_expr).write.parquet(tables.path(CLAIMS))
    activities_df = spark.range(600_000).selectExpr(
        claim_no_expr, "CAST(1 AS DECIMAL(18,2)) AS amount"
    )
    activities_df.write.parquet(tables.path(CLAIM_ACTIVITIES))

    for num_keys in (2000, 8000):
        keys, row_counts = (
            store(
                spark.range(0, 200_000, 200_000 // num_keys).selectExpr(claim_no_expr)
            ),
            {},
        )

        def collect_staged_rows() -> None:
            staged_df = staged_rows(tables, CLAIM_FACT, keys)
            row_counts.update(
                collect_row_counts(staged_df, "activity_count", "amount_total")
            )

        # The shuffle includes each key, its claim and three activities, plus false positives
        # (under 1% of the 800,000 source rows).
        assert (
            4 * num_keys
            < count_shuffled_rows(spark, collect_staged_rows)
            < 7 * num_keys + 8000
        )
        assert row_counts == {(3, Decimal(3)): num_keys}
