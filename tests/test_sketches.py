"""Tests that sketch estimates stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.comparing import database
from tideload.insurance import CLAIM_ACTIVITIES, POLICY_VERSIONS
from tideload.operators import sketches
from tideload.plans import columns, lateness


@pytest.fixture(params=["sf0.001", "sf0.1", "odd_dir", "empty_dir"])
def folder(request, data_dir) -> str:
    name = request.param
    return (
        str(data_dir / name) if name.startswith("sf") else request.getfixturevalue(name)
    )


@pytest.fixture
def exact(folder):
    with database(folder) as connection:
        yield lambda sql: connection.sql(sql).fetchall()


def is_count_within_tolerance(estimate: int, exact_count: int) -> bool:
    return abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def is_rank_within_tolerance(
    sorted_values: list, value, rank: float, tolerance: float
) -> bool:
    min_rank = bisect_left(sorted_values, value)
    max_rank = bisect_right(sorted_values, value)
    return (
        min_rank <= rank + tolerance
        and max_rank >= rank - tolerance
        and min_rank < max_rank
    )


def test_approx_distinct_counts(spark, folder, exact):
    estimates = columns.approx_profile_columns(spark, folder).collect()
    assert len(estimates) == len(POLICY_VERSIONS.columns) + len(
        CLAIM_ACTIVITIES.columns
    )
    for table, column, num_rows, num_nulls, estimate in estimates:
        counts_sql = (
            f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}"
        )
        ((row_count, non_null_count, distinct_count),) = exact(counts_sql)
        assert (num_rows, num_nulls) == (row_count, row_count - non_null_count)
        assert (
            is_count_within_tolerance(estimate, distinct_count)
            and 0 <= estimate <= non_null_count
        )


def test_approx_equi_height_histogram_bounds(spark, folder, exact):
    buckets, *bounds = zip(
        *sorted(columns.approx_height_histogram(spark, folder).collect())
    )
    assert buckets == tuple(range(1, 255))
    for column, endpoints in zip(["premium", "changed_at"], bounds):
        rows = exact(
            f"SELECT {column} FROM policy_versions WHERE {column} IS NOT NULL ORDER BY 1"
        )
        values = [value for (value,) in rows]
        num_rows = len(rows)
        if not values:
            assert set(endpoints) == {None}
            continue
        assert list(endpoints) == sorted(endpoints) and endpoints[-1] == values[-1]
        for bucket, endpoint in zip(buckets, endpoints):
            assert is_rank_within_tolerance(
                values, endpoint, bucket * num_rows / 254, 1 + num_rows / 1000
            )


def test_approx_frequent_keys(spark, folder, exact):
    estimates = columns.approx_frequent_keys(spark, folder).collect()
    for column in ("policy_id", "agent_id", "claim_no"):
        table = "claim_activities" if column == "claim_no" else "policy_versions"
        counts = dict(
            exact(f"SELECT {column}::VARCHAR, count({column}) FROM {table} GROUP BY 1")
        )
        total = sum(counts.values())
        estimates_by_key = {
            row.key_value: row for row in estimates if row.column_name == column
        }
        assert {
            value for value, count in counts.items() if count >= total / 100
        } <= set(estimates_by_key)
        for value, row in estimates_by_key.items():
            assert counts[value] >= total / 200 >= abs(row.approx_rows - counts[value])
            assert row.total_rows == total


def test_approx_commit_lag(spark, folder, exact):
    lags_sql = """
        SELECT hour(changed_at),
               list_sort(list((epoch_us(committed_at) - epoch_us(changed_at)) / 1e6))
        FROM policy_versions WHERE changed_at IS NOT NULL GROUP BY 1"""
    lags_by_hour = dict(exact(lags_sql))
    estimates = lateness.approx_commit_lag(spark, folder).collect()
    assert sorted(row.change_hour for row in estimates) == sorted(lags_by_hour)
    for hour, num_rows, num_late, *quantiles in estimates:
        assert (num_rows, num_late) == (
            len(lags_by_hour[hour]),
            sum(lag > 900 for lag in lags_by_hour[hour]),
        )
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip([0.5, 0.95, 0.99], quantiles):
            assert is_rank_within_tolerance(
                lags_by_hour[hour], estimate, probability * num_rows, 1 + num_rows / 200
            )


def test_approx_keys_per_chunk(spark, folder, exact):
    chunks = exact("""
        SELECT days,
               DATE '2021-11-01' + ((changed_at::DATE - DATE '2021-11-01') // days * days)::INT,
               count(*), count(DISTINCT policy_id)
        FROM (SELECT *, unnest([7, 30, 180]) AS days FROM policy_versions)
        WHERE policy_id IS NOT NULL
          AND changed_at >= '2021-11-01' AND changed_at < '2025-09-16 02:00'
        GROUP BY ALL ORDER BY ALL""")
    estimates = sorted(columns.approx_keys_per_chunk(spark, folder).collect())
    assert [row[:3] for row in estimates] == [chunk[:3] for chunk in chunks]
    for row, (*_, distinct_count) in zip(estimates, chunks):
        assert (
            is_count_within_tolerance(row.approx_keys, distinct_count)
            and 1 <= row.approx_keys <= row.row_count
        )


def test_sketches_merged_across_partitions_stay_within_error_bounds(spark):
    num_rows = 3_000_000
    df = spark.range(num_rows, numPartitions=300).selectExpr(
        "id",
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS key",
    )
    assert is_count_within_tolerance(
        sketches.approx_profile(df.select("id")).first().approx_distinct, num_rows
    )
    for bucket, endpoint in sketches.approx_height_histogram(df, ["id"]).collect():
        assert is_rank_within_tolerance(
            range(num_rows), endpoint, bucket * num_rows / 254, 1 + num_rows / 1000
        )
    (heavy_hitter,) = sketches.approx_frequent_values(df, ["key"]).collect()
    assert (
        heavy_hitter.key_value == "-1"
        and abs(heavy_hitter.approx_rows - num_rows / 100) <= num_rows / 200
    )
