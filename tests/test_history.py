"""Tests for the SCD Type 2 history load with late, duplicate and empty input."""

import random
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from itertools import groupby, zip_longest

import pytest

from tests.comparing import assert_matches_sql, collect_row_counts
from tests.helpers import (
    InMemoryTables,
    at,
    get_control_row,
    create_df,
    raises_injected_failure,
    count_input_rows,
    count_shuffled_rows,
)
from tests.odd_tables import BOUNDARY_TIMESTAMPS
from tideload.insurance import POLICY_PERIODS, POLICY_VERSIONS
from tideload.jobs.history import HistoryLoad, HistoryReport
from tideload.jobs.process import Process
from tideload.plans import facts_sql
from tideload.sources.tables import ParquetTables

HISTORY = replace(POLICY_PERIODS, max_file_rows=40)


def day(offset: int):
    return at("2026-03-31") + timedelta(days=offset)


class FeedHarness:
    """An in-memory change feed and the history load that consumes it."""

    def __init__(self, spark, warehouse):
        self.versions = []
        self.warehouse = warehouse
        self.today = 100
        tables = InMemoryTables(spark, policy_versions=self.versions)
        self.load = HistoryLoad(tables, warehouse, HISTORY, "PERIODS")

    def commit(self, *changes: tuple) -> HistoryReport:
        """Append a version for each (policy ID, change day, agent ID) tuple and run the load."""
        for key, change_day, agent_id in changes:
            version = {
                "version_id": len(self.versions),
                "policy_id": key,
                "agent_id": agent_id,
            }
            timestamps = {
                "changed_at": day(change_day),
                "committed_at": day(self.today),
            }
            self.versions.append(version | timestamps)
        self.today += 1
        return self.load.run(day(self.today))

    def periods(self) -> list[tuple]:
        rows = (
            self.warehouse.read(HISTORY.table)
            .orderBy("policy_id", "valid_from")
            .collect()
        )
        return [
            (start.day, end and end.day, agent_id)
            for _, start, end, *_, agent_id in rows
        ]


@pytest.fixture
def feed(spark, warehouse) -> FeedHarness:
    return FeedHarness(spark, warehouse)


def test_late_version_splits_or_merges_existing_periods(feed):
    feed.commit((1, 2, 7), (1, 6, 7), (1, 9, None), (1, 10, None))
    assert feed.periods() == [(2, 9, 7), (9, None, None)]
    feed.commit((1, 4, 8))
    assert feed.periods() == [(2, 4, 7), (4, 6, 8), (6, 9, 7), (9, None, None)]
    feed.commit((1, 4, 7))
    assert feed.periods() == [(2, 9, 7), (9, None, None)]
    feed.commit((1, 1, 7), (1, 9, 7), (None, 3, 5))
    assert feed.periods() == [(1, 10, 7), (10, None, None)]


def test_recomputes_only_recent_periods_of_changed_policies(feed, warehouse):
    report = feed.commit(
        *((key, offset, offset) for key in range(10) for offset in range(1, 21))
    )
    files = set(warehouse.read(HISTORY.table).inputFiles())
    assert (report, feed.commit((3, 25, 0))) == (
        HistoryReport(10, 200),
        HistoryReport(1, 2),
    )
    assert (
        len(files),
        len(files - set(warehouse.read(HISTORY.table).inputFiles())),
    ) == (10, 1)

    folders = warehouse.snapshot(HISTORY.table).folders
    assert feed.commit() == feed.load.run(day(50)) == HistoryReport(0, 0)
    assert warehouse.snapshot(HISTORY.table).folders == folders
    assert get_control_row(warehouse, "PERIODS").last_success_run == day(feed.today)


def test_rerun_after_failed_watermark_update_is_idempotent(
    feed, warehouse, monkeypatch
):
    def failing_advance(*args, **kwargs):
        raise OSError("made-up failure")

    feed.commit((1, 2, 7))
    with monkeypatch.context() as patch, raises_injected_failure():
        patch.setattr(Process, "advance", failing_advance)
        feed.commit((1, 1, 6), (1, 3, 8))
    before = collect_row_counts(warehouse.read(HISTORY.table))
    assert (
        feed.commit().keys == 1
        and collect_row_counts(warehouse.read(HISTORY.table)) == before
    )
    assert feed.periods() == [(1, 2, 6), (2, 3, 7), (3, None, 8)]


def test_initial_load_scans_feed_once(spark, warehouse, tmp_path, no_broadcast):
    tables = ParquetTables(spark, str(tmp_path))
    num_rows = 20_000
    spark.range(num_rows).selectExpr(
        "id AS version_id",
        "id % 10 AS policy_id",
        "TIMESTAMP_NTZ '2026-04-01' AS changed_at",
        "TIMESTAMP_NTZ '2026-04-02' AS committed_at",
    ).write.parquet(tables.path(POLICY_VERSIONS))
    load = HistoryLoad(tables, warehouse, HISTORY, "PERIODS")
    assert num_rows <= count_input_rows(spark, lambda: load.run(day(3))) < 2 * num_rows
    assert warehouse.read(HISTORY.table).count() == 10


def test_initial_load_skips_null_keys_and_deduplicates_versions(feed):
    feed.versions += [{"version_id": 0, "policy_id": 3, "committed_at": day(100)}] * 2
    report = feed.commit(
        (None, 1, 5), (1, 2, 7), (1, 2, None), (1, 3, None), (2, 4, 8), (2, 5, 9)
    )
    assert report == HistoryReport(2, 3)
    assert feed.periods() == [(2, None, None), (4, 5, 8), (5, None, 9)]


def test_initial_load_without_valid_versions_writes_no_data(feed, warehouse):
    assert feed.commit((None, 1, 5)) == HistoryReport(0, 0)
    assert not warehouse.snapshot(HISTORY.table).folders
    assert feed.commit((1, 2, 7)) == HistoryReport(1, 1)


def test_initial_load_without_watermark_update_does_not_duplicate_periods(
    feed, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(Process, "advance", lambda *args, **kwargs: None)
        feed.commit((1, 2, 7), (1, 4, 8))
    assert feed.commit((1, 3, 8)) == HistoryReport(1, 2)
    assert feed.periods() == [(2, 3, 7), (3, None, 8)]


def test_period_start_and_end_are_computed_in_one_shuffle(spark):
    num_rows = 20_000
    states_df = spark.range(num_rows).selectExpr(
        "id DIV 4 AS policy_id",
        "timestampadd(DAY, id % 4, TIMESTAMP_NTZ '2026-04-01') AS valid_from",
        "CAST(1 AS DECIMAL(18,2)) AS premium",
        "'OPEN' AS policy_status",
        "id AS agent_id",
    )
    assert (
        count_shuffled_rows(spark, lambda: HISTORY.periods(states_df).collect())
        == num_rows
    )


def test_hot_key_periods_span_block_boundaries(spark):
    # Policy 1 rarely changes, so many of its blocks have no period start. Policy 2 changes often.
    rng, states, expected = random.Random(3), [], []
    for key, num_days, run_length in [(1, 900, 150), (2, 500, 2), (3, 5, 2), (4, 1, 1)]:
        values = [
            (None, None, None),
            (None, "A", None),
            (None, "a", None),
            (None, "a", 7),
        ]
        run_values = [rng.choice(values) for _ in range(num_days)]
        key_states = [
            (key, day(i), *run_values[i // run_length]) for i in range(num_days)
        ]
        starts = [
            next(group) for _, group in groupby(key_states, key=lambda state: state[2:])
        ]
        for start, end in zip_longest(starts, starts[1:]):
            expected.append((*start[:2], end and end[1], *start[2:]))
        states += key_states

    columns = {
        name: dtype
        for name, dtype in HISTORY.table.columns.items()
        if name != "valid_to"
    }
    periods_df = HISTORY.periods(
        create_df(spark, columns, rng.sample(states, len(states)))
    )
    assert collect_row_counts(periods_df) == Counter(expected)


def test_incremental_loads_match_full_load(spark, warehouse, odd_dir):
    load = HistoryLoad(ParquetTables(spark, odd_dir), warehouse, HISTORY, "PERIODS")
    for now in [*sorted(BOUNDARY_TIMESTAMPS)[2::4], at("9999-01-01")]:
        load.run(now)
    assert_matches_sql(
        warehouse.read(HISTORY.table), facts_sql.POLICY_HISTORY_LOAD, odd_dir
    )
