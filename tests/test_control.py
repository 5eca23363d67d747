"""Tests for bulk operations on the control table and the request queue."""

from contextlib import nullcontext
from datetime import timedelta

import pytest

from tests.comparing import collect_row_counts, collect_sorted_values
from tests.helpers import (
    at,
    get_audit_trail,
    get_control_row,
    append_records,
    process,
    raises_load_error,
    request,
)
from tideload.insurance import POLICY_SOURCE
from tideload.jobs.control import ControlTable
from tideload.jobs.process import Process
from tideload.jobs.requests import RequestQueue
from tideload.operators import control
from tideload.session import map_concurrently
from tideload.sources.logs import AuditLog
from tideload.sources.schemas import CONTROL, REJECTED_REQUESTS, REQUESTS

MARK = at("2026-04-15 22:00")
NOW = at("2026-04-16 01:00")


@pytest.mark.parametrize(
    ("mark", "chunk_days", "ceiling"),
    [
        (MARK, 0, NOW),
        (at("2020-01-01"), 7, at("2020-01-08")),
        (at("2026-03-28 02:30"), 1, at("2026-03-29 02:30")),
        (at("2026-04-10"), 7, NOW),
        (MARK, 2**31 - 1, NOW),
        (NOW, -1, NOW + timedelta(seconds=1)),
        (NOW, 0, None),
        (MARK, -(2**31), None),
    ],
)
def test_single_and_bulk_open_compute_same_upper_bound(
    warehouse, mark, chunk_days, ceiling
):
    append_records(warehouse, CONTROL, [process("P", mark, chunk_days=chunk_days)])
    control_df = warehouse.read(CONTROL)
    expected = (ceiling, None if ceiling else "CLOCK_BEHIND")
    opened_run = control.open_runs(control_df, NOW, "someone").first()
    planned_window = (
        control.plan_windows(control_df, NOW).filter("window_no = 1").first()
    )
    assert (
        (opened_run.target_run, opened_run.error)
        == (planned_window.extract_to, planned_window.error)
        == expected
    )

    with nullcontext() if ceiling else raises_load_error("CLOCK_BEHIND"):
        Process(warehouse, "P", "someone").open(NOW)
    assert tuple(get_control_row(warehouse, "P")) == opened_run[: len(CONTROL.columns)]


def test_concurrent_processes_do_not_lose_updates(spark, warehouse):
    def run_process(name: str) -> None:
        Process(warehouse, name).open(NOW)
        Process(warehouse, name).close(NOW)

    append_records(warehouse, CONTROL, [process(name, MARK) for name in "ABCD"])
    map_concurrently(spark, run_process, "ABC")
    watermarks = sorted(
        collect_row_counts(
            warehouse.read(CONTROL), "process_name", "last_success_run"
        ).elements()
    )
    assert watermarks == [("A", NOW), ("B", NOW), ("C", NOW), ("D", MARK)]


def test_duplicate_watermark_is_reported(spark):
    control_df = CONTROL.to_frame(spark, [process("P", MARK), process("P", NOW)])
    watermarks_df = control.read_watermarks(control_df, control_df)
    assert collect_row_counts(watermarks_df) == {
        ("P", None, None, "DUPLICATE_WATERMARK"): 1
    }


def test_upsert_overrides_caller_supplied_audit_columns(spark):
    control_df = CONTROL.to_frame(spark, [process("P", MARK)])
    watermarks_df = CONTROL.to_frame(
        spark, [process(name, MARK, updated_by="forged") for name in "PQ"]
    )
    upserted_df = control.upsert_watermarks(control_df, watermarks_df, NOW, "operator")
    assert collect_row_counts(upserted_df, "updated_at", "updated_by") == {
        (NOW, "operator"): 2
    }


@pytest.fixture
def table(warehouse):
    processes = [
        process("A", MARK),
        process("B", MARK, process_status="FAILED"),
        process("C", NOW),
    ]
    append_records(warehouse, CONTROL, processes)
    return ControlTable(warehouse)


def test_open_all_and_close_all_are_persisted_and_audited(table, warehouse):
    assert collect_row_counts(
        table.open_all(NOW), *CONTROL.columns
    ) == collect_row_counts(table.read())
    closed_rows = collect_row_counts(table.close_all(NOW), *CONTROL.columns)
    assert closed_rows == collect_row_counts(table.read())
    assert get_audit_trail(
        warehouse, "process_name", "step_name", "status", "extract_to"
    ) == [
        ("A", "OPEN RUN", "IN_PROGRESS", NOW),
        ("B", "OPEN RUN", "WARNING", None),
        ("B", "OPEN RUN", "IN_PROGRESS", NOW),
        ("C", "OPEN RUN", "FAILED", None),
        ("A", "CLOSE RUN", "COMPLETED", None),
        ("B", "CLOSE RUN", "COMPLETED", None),
        ("C", "CLOSE RUN", "FAILED", None),
    ]

    assert (
        collect_sorted_values(table.close_all(NOW + timedelta(hours=1)), "error")
        == ["INVALID_CLOSE"] * 3
    )
    assert collect_row_counts(table.read()) == closed_rows


def test_truncated_control_table_is_restored_from_audit_log(table, warehouse):
    table.open_all(NOW)
    table.close_all(NOW)
    table.open_all(NOW + timedelta(days=1))
    warehouse.publish(warehouse.snapshot(CONTROL).draft_clear())
    table.restore_marks(AuditLog(warehouse).read(), NOW)
    assert collect_sorted_values(table.read(), "process_name") == ["A", "B"]
    assert get_control_row(warehouse, "B").last_success_run == NOW


def test_enqueue_deduplicates_keys_regardless_of_request_status(spark, warehouse):
    append_records(
        warehouse,
        REQUESTS,
        [request(1, status="COMPLETED"), request(2, table_source="CLAIMS")],
    )
    queue = RequestQueue(warehouse)
    keys_df = spark.sql("VALUES 1, 2, 2, NULL")

    first_result = queue.enqueue(keys_df, POLICY_SOURCE, NOW, "operator")
    assert collect_row_counts(first_result.accepted) == {
        ("BATCH_1", "POLICIES", 2, "PENDING", "operator", NOW): 1
    }
    assert collect_sorted_values(first_result.rejected, "record_id") == [1]

    assert queue.enqueue(keys_df, POLICY_SOURCE, NOW, "operator").accepted.count() == 0
    assert queue.read().count() == 3
    assert collect_sorted_values(warehouse.read(REJECTED_REQUESTS), "record_id") == [
        1,
        1,
        2,
    ]


@pytest.mark.parametrize(
    ("batches", "completed"), [([], []), (["BATCH_1"], [1]), (None, [1, 2])]
)
def test_complete_updates_only_pending_requests_in_selected_batches(
    warehouse, batches, completed
):
    append_records(
        warehouse,
        REQUESTS,
        [request(1), request(2, batch_name="B"), request(3, status="ERROR")],
    )
    queue = RequestQueue(warehouse)
    queue.complete(batches)
    assert (
        collect_sorted_values(queue.read().filter("status = 'COMPLETED'"), "record_id")
        == completed
    )
