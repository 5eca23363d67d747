"""Tests for the error bounds and incremental refresh of stored statistics."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import product

import pytest

from tests.comparing import database, collect_sorted_values
from tests.helpers import at
from tideload.insurance import POLICY_VERSIONS
from tideload.jobs.statistics import TABLE_SCOPE, RefreshReport, StoredStatistics
from tideload.operators.profile import DEFAULT_NUM_BUCKETS
from tideload.plans.columns import refresh_stored_statistics
from tideload.plans.workspace import LAST_LOAD
from tideload.sources.tables import Partitioning, Table

READINGS = Table(
    "readings", {"id": "bigint"}, Partitioning("part", "string(id DIV 1000000)")
)


def assert_equi_height_buckets(endpoints: list, sorted_values: list) -> None:
    tolerance = 1 + len(sorted_values) / 500
    assert (
        len(endpoints) == DEFAULT_NUM_BUCKETS
        and endpoints == sorted(endpoints)
        and set(endpoints) <= set(sorted_values)
    )
    for bucket, endpoint in enumerate(endpoints, start=1):
        expected_rank = bucket * len(sorted_values) / DEFAULT_NUM_BUCKETS
        assert (
            bisect_left(sorted_values, endpoint) - tolerance
            <= expected_rank
            <= bisect_right(sorted_values, endpoint) + tolerance
        )


@pytest.mark.parametrize("tables", ["ordinary", "odd", "empty"])
def test_refreshed_statistics_are_within_error_bounds(
    spark, data_dir, odd_dir, empty_dir, tables
):
    input_dir = {
        "ordinary": str(data_dir / "sf0.1"),
        "odd": odd_dir,
        "empty": empty_dir,
    }[tables]
    rows_by_scope = defaultdict(list)
    with database(input_dir) as connection:
        rows_by_scope[TABLE_SCOPE] = connection.sql("FROM policy_versions").fetchall()
    for row in rows_by_scope[TABLE_SCOPE]:
        rows_by_scope[f"{row[-2]:%Y-%m}" if row[-2] else "none"].append(row)

    stats_rows = refresh_stored_statistics(spark, input_dir).collect()
    column_names = list(POLICY_VERSIONS.columns)
    assert sorted(row[:2] for row in stats_rows) == sorted(
        product(rows_by_scope, column_names)
    )
    for row in stats_rows:
        records, column_index = rows_by_scope[row.scope], column_names.index(
            row.column_name
        )
        values = [
            record[column_index]
            for record in records
            if record[column_index] is not None
        ]
        assert row.refreshed == any(record[-1] >= LAST_LOAD for record in records)
        assert (row.num_rows, row.num_nulls) == (
            len(records),
            len(records) - len(values),
        )
        assert row.approx_distinct == pytest.approx(len(set(values)), rel=0.03, abs=1)
        if row.column_name == "premium" and values:
            assert_equi_height_buckets(row.endpoints, sorted(values))
        else:
            assert row.endpoints is None


def test_refresh_reads_only_changed_data(spark, warehouse):
    def create_ids_df(partition: int, start: int, stop: int):
        return spark.range(partition * 10**6 + start, partition * 10**6 + stop)

    def collect_stats_by_scope() -> dict:
        return {
            row.scope: (row.num_rows, row.gathered_at.day)
            for row in stats.read().collect()
        }

    stats = StoredStatistics(warehouse, READINGS, ["id"])
    warehouse.append(
        READINGS,
        create_ids_df(0, 0, 10)
        .union(create_ids_df(1, 0, 50_000))
        .union(create_ids_df(2, 0, 30)),
    )
    assert stats.refresh(at("2026-04-01")).partitions == ("0", "1", "2")
    initial_folders = warehouse.folders()
    assert (
        stats.refresh(at("2026-04-02")) == RefreshReport()
        and warehouse.folders() == initial_folders
    )

    append_draft = warehouse.draft_append(READINGS, create_ids_df(1, 40_000, 90_000))
    warehouse.publish(append_draft)
    assert stats.refresh(at("2026-04-03")) == RefreshReport(("1",), append_draft.added)
    assert collect_stats_by_scope() == {
        "0": (10, 1),
        "1": (100_000, 3),
        "2": (30, 1),
        "all": (100_040, 3),
    }
    unchanged_folders = set(initial_folders[stats.sketches.name]) & set(
        warehouse.snapshot(stats.sketches).folders
    )
    assert len(unchanged_folders) == 2

    report_df = stats.read("id")
    assert all(stats.sketches.name in path for path in report_df.inputFiles())
    table_stats = report_df.filter(report_df.scope == TABLE_SCOPE).first()
    assert table_stats.approx_distinct == pytest.approx(90_040, rel=0.03)
    assert_equi_height_buckets(
        table_stats.endpoints, collect_sorted_values(warehouse.read(READINGS), "id")
    )

    warehouse.publish(
        warehouse.snapshot(READINGS)
        .partitions(["2"])
        .draft_replace(create_ids_df(2, 0, 5))
    )
    warehouse.publish(warehouse.snapshot(READINGS).partitions(["0"]).draft_clear())
    assert stats.refresh(at("2026-04-04")).partitions == ("0", "2")
    assert collect_stats_by_scope() == {
        "1": (100_000, 3),
        "2": (5, 4),
        "all": (100_005, 4),
    }


def test_refresh_rejects_unpartitioned_files(spark, warehouse, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    warehouse.attach(READINGS, str(tmp_path / "given"))
    with pytest.raises(ValueError, match="compact"):
        StoredStatistics(warehouse, READINGS).refresh(at("2026-04-01"))
