"""Tests that final streaming state is independent of arrival order, batch size and restarts."""

import random
from collections import Counter
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import (
    assert_matches_sql,
    collect_row_counts,
    collect_sorted_values,
)
from tests.helpers import (
    InMemoryTables,
    at,
    configured,
    append_records,
    raises_injected_failure,
    raises_load_error,
    request,
)
from tests.odd_tables import (
    Tables,
    generate_edge_case_tables,
    to_arrow,
    drop_far_future_completions,
)
from tideload.insurance import (
    ACTIVITIES_BY_CLAIM_SOURCE,
    ACTIVITY_MATCH,
    CLAIM_ACTIVITIES,
    ACTIVITY_CLAIM_FK,
    CLAIM_SOURCE,
    CLAIMS,
    COMPLETIONS,
    MART_READINESS,
    POLICY_FACT,
    POLICY_FEED,
    POLICY_VERSIONS,
)
from tideload.plans import streams, streams_sql
from tideload.sources.schemas import AUDIT_LOG, REQUESTS
from tideload.sources.tables import Clustering, ParquetTables, Table
from tideload.streaming import (
    deadlines,
    facts,
    monitoring,
    parents,
    sinks,
    staging,
    watermarked,
)

NOW = at("2026-04-16 01:00")
STREAM_PLANS = [name for name in vars(streams) if name.startswith("stream_")]


def split_tables_into_files(tables: Tables, root: Path) -> str:
    """Randomly split each table into three Parquet files."""
    rng = random.Random(2)
    for table, rows in tables:
        table_dir = root / f"{table.name}.parquet"
        shuffled = rng.sample(rows, len(rows))
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(
                to_arrow(table, shuffled[part::3]), table_dir / f"{part}.parquet"
            )
    return str(root)


@pytest.fixture
def batches_seen(monkeypatch) -> list[int]:
    """Read one file per batch and fail after the second is applied but before Spark commits it."""
    batch_ids = []
    original_stream = ParquetTables.stream
    original_start = sinks._start

    def start_and_restart(stream_df, apply_batch, checkpoint, trigger):
        def apply_and_fail_once(batch_df, batch_id):
            apply_batch(batch_df, batch_id)
            batch_ids.append(batch_id)
            if batch_ids == [0, 1]:
                raise OSError("made-up failure")

        with raises_injected_failure():
            original_start(
                stream_df, apply_and_fail_once, checkpoint, trigger
            ).awaitTermination()
        return original_start(stream_df, apply_and_fail_once, checkpoint, trigger)

    monkeypatch.setattr(sinks, "_start", start_and_restart)
    monkeypatch.setattr(
        ParquetTables,
        "stream",
        lambda *args: original_stream(*args, maxFilesPerTrigger=1),
    )
    return batch_ids


@pytest.mark.parametrize("name", STREAM_PLANS)
def test_out_of_order_input_with_replayed_batch_matches_sql(
    spark, tmp_path, batches_seen, name
):
    tables = generate_edge_case_tables(seed=2)
    tables = (
        drop_far_future_completions(tables)
        if name == "stream_day_deadlines"
        else tables
    )
    input_dir = split_tables_into_files(tables, tmp_path)
    result_df = getattr(streams, name)(spark, input_dir)
    assert batches_seen == [0, 1, 1, 2]
    assert_matches_sql(result_df, getattr(streams_sql, name.upper()), input_dir)


def append_to_stream(spark, root: Path, table: Table, records: list[dict]):
    """Append a Parquet file to a table and return the table as a streaming DataFrame."""
    table_dir = root / f"{table.name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        table.to_arrow(records), table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )
    return ParquetTables(spark, str(root)).stream(table)


def append_activities_to_stream(
    spark, root: Path, claims_by_activity: dict, changed_at: datetime
):
    records = (
        {"activity_id": key, "claim_no": claim}
        for key, claim in claims_by_activity.items()
    )
    return append_to_stream(
        spark,
        root,
        CLAIM_ACTIVITIES,
        [record | {"changed_at": changed_at} for record in records],
    )


def test_late_versions_are_quarantined_across_restarts(spark, warehouse, tmp_path):
    def run_batch(*lags: timedelta) -> None:
        records = [
            {
                "version_id": key,
                "policy_id": key,
                "changed_at": NOW,
                "committed_at": NOW + lag,
            }
            for key, lag in enumerate(lags)
        ]
        versions_df = append_to_stream(spark, tmp_path, POLICY_VERSIONS, records)
        staging.stage_changes(versions_df, warehouse, POLICY_FEED).awaitTermination()

    on_time = timedelta(minutes=15)
    late = timedelta(minutes=15, microseconds=1)
    run_batch(on_time, late)
    run_batch(on_time, late, -late)
    assert collect_sorted_values(
        warehouse.read(staging.change_staging_table(POLICY_FEED)), "policy_id"
    ) == [0, 2]
    assert collect_sorted_values(
        warehouse.read(staging.late_versions_table(POLICY_FEED)), "policy_id"
    ) == [1, 1]


def test_requests_complete_atomically_with_fact_rows(spark, warehouse, tmp_path):
    tables = InMemoryTables(spark, policies=[{"policy_id": 1}])
    requests_df = append_to_stream(spark, tmp_path, REQUESTS, [request(1), request(2)])

    tables.failing.add("policies")
    with raises_injected_failure():
        facts.serve_requests(
            requests_df, tables, warehouse, POLICY_FACT
        ).awaitTermination()
    assert warehouse.folders() == {}

    tables.failing.clear()
    facts.serve_requests(requests_df, tables, warehouse, POLICY_FACT).awaitTermination()
    assert collect_sorted_values(warehouse.read(POLICY_FACT.table), "policy_id") == [1]
    assert collect_row_counts(
        warehouse.read(facts.HANDLED_REQUESTS), "record_id", "status", "outcome"
    ) == {
        (1, "COMPLETED", "INSERTED"): 1,
        (2, "PENDING", "NOT_FOUND"): 1,
    }


def test_noop_batch_does_not_rewrite_queue_or_fact_table(spark, warehouse, tmp_path):
    tables = InMemoryTables(spark, policies=[{"policy_id": 1}])
    append_records(warehouse, REQUESTS, [request(1), request(2)])

    def run_batch_and_list_folders(*keys: int) -> list[tuple[str, ...]]:
        requests_df = append_to_stream(
            spark, tmp_path, REQUESTS, [request(key) for key in keys]
        )
        facts.serve_requests(
            requests_df, tables, warehouse, POLICY_FACT
        ).awaitTermination()
        return [
            warehouse.snapshot(table).folders for table in (REQUESTS, POLICY_FACT.table)
        ]

    assert run_batch_and_list_folders(1) == run_batch_and_list_folders(1, 2)
    expected_statuses = {(1, "COMPLETED"): 1, (2, "PENDING"): 1}
    for table in (REQUESTS, facts.HANDLED_REQUESTS):
        assert (
            collect_row_counts(warehouse.read(table), "record_id", "status")
            == expected_statuses
        )


def test_restart_fails_when_checkpoint_is_missing(spark, warehouse, tmp_path):
    warehouse.publish(counters={"_streams/counts": 3})
    with raises_load_error("CHECKPOINT_LOST"):
        sinks.write_stream_to_warehouse(
            append_to_stream(spark, tmp_path, REQUESTS, []), warehouse, "counts", list
        )


def test_status_table_has_one_row_per_process_after_each_batch(
    spark, warehouse, tmp_path
):
    def run_batch(num_processes: int, log_id: int, status: str) -> Counter:
        common_fields = {"log_id": log_id, "step_name": "CLOSE RUN", "status": status}
        records = [
            {"process_name": f"P{i}"} | common_fields for i in range(num_processes)
        ]
        audit_df = append_to_stream(spark, tmp_path, AUDIT_LOG, records)
        monitoring.track_processes(audit_df, warehouse).awaitTermination()
        return collect_row_counts(
            warehouse.read(monitoring.PROCESS_STATUS), "failures", "failing"
        )

    assert run_batch(100, 1, "FAILED") == {(1, True): 100}
    assert run_batch(2, 3, "COMPLETED") == {(1, True): 98, (1, False): 2}
    assert run_batch(1, 2, "FAILED") == {(1, True): 98, (1, False): 1, (2, False): 1}


def test_child_counts_use_rocksdb_state_store_and_survive_restart(
    spark, warehouse, tmp_path
):
    def run_batch(*claims: str) -> Counter:
        records = [{"claim_no": claim, "changed_at": NOW} for claim in claims]
        activities_df = append_to_stream(spark, tmp_path, CLAIM_ACTIVITIES, records)
        parent_child_sources = CLAIM_SOURCE, ACTIVITIES_BY_CLAIM_SOURCE
        query = staging.stage_parents(
            activities_df, tables, warehouse, *parent_child_sources
        )
        query.awaitTermination()
        assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
        # Simulate losing all executors so the next run must restore state from the checkpoint.
        spark._jvm.org.apache.spark.sql.execution.streaming.state.StateStore.stop()
        staged_df = warehouse.read(staging.parent_staging_table(CLAIM_SOURCE))
        return collect_row_counts(staged_df, "claim_no", "child_changes", "has_parent")

    tables = InMemoryTables(spark, claims=[{"claim_no": "A"}])
    assert run_batch("A", "A", "B") == {("A", 2, True): 1, ("B", 1, False): 1}
    assert run_batch("A", "C") == {
        ("A", 3, True): 1,
        ("B", 1, False): 1,
        ("C", 1, False): 1,
    }
    state_file_suffixes = {
        path.suffix for path in tmp_path.glob("warehouse/_streams/*/state/*/*/*")
    }
    assert ".changelog" in state_file_suffixes and ".delta" not in state_file_suffixes
    assert all(spark.conf.get(name, None) is None for name in sinks.STATE_ON_DISK)


def test_batch_rewrites_only_files_of_changed_policies(spark, warehouse, tmp_path):
    def run_batch(keys: range, version: int) -> set[str]:
        common_fields = {"version_id": version, "agent_id": version, "changed_at": NOW}
        records = [{"policy_id": key} | common_fields for key in keys]
        versions_df = append_to_stream(spark, tmp_path, POLICY_VERSIONS, records)
        facts.follow_feed(versions_df, warehouse, POLICY_FEED, fact).awaitTermination()
        return set(warehouse.read(table).inputFiles())

    row_per_file_table = replace(
        POLICY_FACT.table, clustering=Clustering("policy_id", max_rows=2)
    )
    fact = replace(POLICY_FACT, table=row_per_file_table)
    table = facts.versioned_fact_table(fact)
    files_before = run_batch(range(1, 7), version=1)
    files_after = run_batch(range(6, 8), version=2)
    assert (len(files_before), len(files_before & files_after), len(files_after)) == (
        6,
        5,
        7,
    )
    assert collect_row_counts(warehouse.read(table), "agent_id") == {(1,): 5, (2,): 2}


def test_late_arriving_claim_matches_pending_activities(spark, warehouse, tmp_path):
    def run_batch(
        activities: dict[int, str | None], claim_lags: dict[str, int]
    ) -> list[tuple]:
        records = [
            {
                "claim_no": claim,
                "policy_id": lag,
                "changed_at": NOW + timedelta(minutes=lag),
            }
            for claim, lag in claim_lags.items()
        ]
        activities_df = append_activities_to_stream(spark, tmp_path, activities, NOW)
        claims_df = append_to_stream(spark, tmp_path, CLAIMS, records)
        parents.match_parents(
            activities_df, claims_df, warehouse, ACTIVITY_MATCH
        ).awaitTermination()
        rows = warehouse.read(ACTIVITY_MATCH.matches).orderBy("activity_id").collect()
        assert all(row.has_parent == (row.timing != "NO_PARENT") for row in rows)
        return [(row.policy_id, row.timing) for row in rows]

    def get_pending_ids() -> list[int]:
        return collect_sorted_values(
            warehouse.read(ACTIVITY_MATCH.waiting), "activity_id"
        )

    orphan = (None, "NO_PARENT")
    parent_first = (0, "PARENT_FIRST")
    assert run_batch({1: "A", 2: "B", 3: "C", 4: "", 5: None}, {"A": 0}) == [
        parent_first,
        *[orphan] * 4,
    ]
    assert get_pending_ids() == [2, 3]
    updated_matches = run_batch({}, {"B": 15, "C": 16, "": 0})
    assert updated_matches == [
        parent_first,
        (15, "WITHIN_OVERLAP"),
        (16, "LATE"),
        orphan,
        orphan,
    ]
    assert get_pending_ids() == []
    assert run_batch({6: "A", 7: "a"}, {}) == [
        *updated_matches,
        parent_first,
        orphan,
    ] and get_pending_ids() == [7]


def test_day_is_evaluated_at_deadline_and_evicted_from_state(
    spark, warehouse, tmp_path
):
    def run_batch(*completions: tuple) -> dict[tuple, tuple]:
        records = [
            dict(zip(COMPLETIONS.columns, (*processes, at(time))))
            for *processes, time in completions
        ]
        completions_df = append_to_stream(spark, tmp_path, COMPLETIONS, records)
        processes_df = spark.sql("VALUES 'BUSY', 'IDLE'")
        rule = MART_READINESS
        start_date = date(2026, 3, 28)
        deadlines.evaluate_daily_readiness(
            completions_df, processes_df, warehouse, rule, start_date
        ).awaitTermination()
        rows = warehouse.read(deadlines.DAILY_READINESS_RESULTS).collect()
        results = {
            (r.waiting_process, r.finish_day.day): (r.silent, r.flag) for r in rows
        }
        assert len(results) == len(rows)
        return results

    assert run_batch(("BUSY", "HOURLY_FEED", "2026-03-28 23:59:59.999999")) == {}
    first_day = {("BUSY", 28): (False, "N"), ("IDLE", 28): (True, "N")}
    assert run_batch((None, None, "2026-03-29")) == first_day
    inactive_days = {
        (name, day): (True, "N") for name in ("BUSY", "IDLE") for day in (29, 30)
    }
    assert (
        run_batch(("STRANGER", "CORE_EXPORT", "2026-03-31 12:00"))
        == first_day | inactive_days
    )

    folders_before = set(warehouse.snapshot(deadlines.DAILY_READINESS_RESULTS).folders)
    corrected = run_batch(
        ("BUSY", "CORE_EXPORT", "2026-03-28 01:00"), ("IDLE", None, "2026-03-28")
    )
    assert (
        corrected
        == {("BUSY", 28): (False, "T"), ("IDLE", 28): (False, "N")} | inactive_days
    )
    (rewritten_folder,) = folders_before - set(
        warehouse.snapshot(deadlines.DAILY_READINESS_RESULTS).folders
    )
    assert rewritten_folder.endswith("2026-03-28")
    assert collect_sorted_values(warehouse.read(deadlines.OPEN_DAY), "finish_day") == [
        date(2026, 3, 31)
    ]


def test_future_dated_completion_does_not_close_days_ahead_of_processing_time(
    spark, warehouse, tmp_path
):
    def run_batch(now: str, *finish_times: str) -> list[tuple]:
        records = [
            {"waiting_process": "BUSY", "finished_at": at(time)}
            for time in finish_times
        ]
        completions_df = append_to_stream(spark, tmp_path, COMPLETIONS, records)
        processes_df = spark.sql("VALUES 'BUSY'")
        start_date = date(2026, 3, 1)
        deadlines.evaluate_daily_readiness(
            completions_df,
            processes_df,
            warehouse,
            MART_READINESS,
            start_date,
            clock=lambda: at(now),
        ).awaitTermination()
        results = warehouse.read(deadlines.DAILY_READINESS_RESULTS).collect()
        return sorted((row.finish_day.day, row.silent) for row in results)

    assert run_batch("2026-03-03 10:00", "2026-03-04", "9026-03-03") == [
        (1, True),
        (2, True),
    ]
    assert run_batch("2026-03-01 10:00", "2026-03-02") == [(1, True), (2, False)]
    assert run_batch("2026-03-05", "2026-03-05") == [
        (1, True),
        (2, False),
        (3, True),
        (4, False),
    ]
    open_days = collect_sorted_values(warehouse.read(deadlines.OPEN_DAY), "finish_day")
    assert set(open_days) == {date(2026, 3, 5), date(9026, 3, 3)}


def collect_stream_output(stream_df, output_mode: str, root: Path) -> list[tuple]:
    """Resume a stream from its checkpoint, process all available data and return the output."""
    rows = []
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: rows.extend(batch_df.collect())
    )
    options = {
        "outputMode": output_mode,
        "checkpointLocation": str(root / "checkpoint"),
    }
    writer.trigger(availableNow=True).start(**options).awaitTermination()
    return sorted(map(tuple, rows))


def test_watermarked_stream_deduplicates_changes_within_overlap(spark, tmp_path):
    def run_batch(*changes: tuple) -> list[tuple]:
        records = [{"policy_id": key, "changed_at": time} for key, time in changes]
        versions_df = append_to_stream(spark, tmp_path, POLICY_VERSIONS, records)
        return collect_stream_output(
            watermarked.deduplicate_versions(versions_df, POLICY_FEED),
            "append",
            tmp_path,
        )

    within_overlap = NOW - timedelta(minutes=14)
    too_late = NOW - timedelta(minutes=16)
    assert run_batch((1, NOW), (1, NOW), (None, NOW), (2, None)) == [(1, NOW)]
    assert run_batch((1, NOW), (2, within_overlap), (3, too_late)) == [
        (2, within_overlap)
    ]


def test_watermarked_readiness_flag_updates_as_completions_arrive(spark, tmp_path):
    def run_batch(**finish_times: str) -> list[tuple]:
        records = [
            {
                "waiting_process": "W",
                "finished_process": name,
                "finished_at": at(f"2026-03-{time}"),
            }
            for name, time in finish_times.items()
        ]
        completions_df = append_to_stream(spark, tmp_path, COMPLETIONS, records)
        flags_df = watermarked.compute_readiness_updates(completions_df, MART_READINESS)
        return collect_stream_output(
            flags_df.selectExpr("day(finish_day)", "flag"), "update", tmp_path
        )

    assert run_batch(HOURLY_FEED="29 00:00", MART_BUILD="28 23:59") == [
        (28, "N"),
        (29, "N"),
    ]
    assert run_batch(CORE_EXPORT="29 02:30") == [(29, "T")]
    assert run_batch(MART_BUILD="29 23:59") == [(29, "N")]


def test_interval_join_matches_parents_only_within_time_bound(spark, tmp_path):
    def run_batch(
        offset_minutes: int, activities: dict[int, str], claims: list[str]
    ) -> list[tuple]:
        common_fields = {"changed_at": NOW + timedelta(minutes=offset_minutes)}
        activities_df = append_activities_to_stream(
            spark, tmp_path, activities, common_fields["changed_at"]
        )
        claims_df = append_to_stream(
            spark,
            tmp_path,
            CLAIMS,
            [{"claim_no": claim} | common_fields for claim in claims],
        )
        join_interval = timedelta(hours=1)
        joined_df = watermarked.join_parents_within_interval(
            activities_df, claims_df, ACTIVITY_CLAIM_FK, [], join_interval
        )
        with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
            return collect_stream_output(joined_df, "append", tmp_path)

    assert run_batch(0, {1: "A", 2: "B", 3: "C"}, ["A"]) == [(1, "A", True)]
    assert run_batch(60, {}, ["B"]) == [(2, "B", True)]
    assert run_batch(200, {4: "D"}, ["C", "D"]) == [(3, "C", False), (4, "D", True)]
