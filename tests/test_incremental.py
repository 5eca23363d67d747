"""Incremental load tests on handwritten rows: window bounds, modes, validation and recovery."""

from datetime import timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.comparing import collect_row_counts, collect_sorted_values
from tests.helpers import (
    InMemoryTables,
    at,
    get_audit_trail,
    configured,
    get_control_row,
    append_records,
    raises_injected_failure,
    process,
    raises_load_error,
    request,
)
from tideload.insurance import (
    CLAIM_FACT,
    NIGHTLY_LOAD,
    POLICIES,
    POLICY_FACT,
    POLICY_LOAD,
    POLICY_SOURCE,
    WAREHOUSE_LOAD,
)
from tideload.jobs.incremental import IncrementalLoad, LoadModel, run_batches
from tideload.jobs.requests import RequestQueue
from tideload.jobs.staging import SourceStaging, clean_staging
from tideload.operators import runs
from tideload.plans import loads, steps
from tideload.plans import workspace as plan_settings
from tideload.sources.schemas import CONTROL, REQUESTS
from tideload.sources.warehouse import Warehouse

MARK = at("2026-04-15 22:00")
NOW = at("2026-04-16 01:00")
LONG_AGO = at("2026-01-01")
STAGING = SourceStaging(None, POLICY_SOURCE, "MAIN").table
FACT = POLICY_FACT.table
BUSINESS_COLUMNS = [POLICY_FACT.key, *POLICY_FACT.attributes]

CHANGE_TIMES = {
    1: at("2026-04-15 21:44:59.999999"),
    2: at("2026-04-15 21:45"),
    3: MARK,
    4: at("2026-04-16 00:59:59.999999"),
    5: NOW,
    6: LONG_AGO,
    7: LONG_AGO,
    8: None,
    9: LONG_AGO,
    None: MARK,
}
QUEUED_REQUESTS = [
    request(1, table_source="CLAIMS", batch_name="BATCH_9"),
    request(3),
    request(6),
    request(7, status="COMPLETED"),
    request(9, batch_name="BATCH_2"),
    request(99),
]
EXPECTED_FACT_ROWS = {
    (1, Decimal(1), LONG_AGO, 1, "old", "old"),
    (2, None, LONG_AGO, 2, "old", "new"),
    (3, None, MARK, 2, "new", "new"),
    (4, None, MARK, 2, "new", "new"),
    (6, None, LONG_AGO, 2, "old", "new"),
}


@pytest.fixture
def tables(spark):
    values = {
        "signed_at": MARK,
        "agent_id": 2,
        "product_code": "new",
        "policy_status": "new",
    }
    rows = [
        {"policy_id": key, "changed_at": ts} | values
        for key, ts in CHANGE_TIMES.items()
    ]
    return InMemoryTables(spark, policies=rows)


@pytest.fixture
def load(tables, warehouse):
    old_values = dict(
        zip(POLICY_FACT.attributes, [Decimal(1), LONG_AGO, 1, "old", "old"])
    )
    append_records(
        warehouse,
        FACT,
        [{"policy_id": key, "inserted_at": LONG_AGO} | old_values for key in (1, 2, 6)],
    )
    append_records(
        warehouse, CONTROL, [process("MAIN", MARK), process("OTHER", LONG_AGO)]
    )
    append_records(warehouse, REQUESTS, QUEUED_REQUESTS)
    return IncrementalLoad(tables, warehouse, POLICY_LOAD, "MAIN")


def recreate_load(
    load: IncrementalLoad, process_name: str = "MAIN", **kwargs
) -> IncrementalLoad:
    """Recreate the load with a new Warehouse instance to simulate a separate application."""
    warehouse = Warehouse(load.warehouse.spark, load.warehouse.folder.path)
    return IncrementalLoad(load.tables, warehouse, load.model, process_name, **kwargs)


def pending(warehouse) -> list[int]:
    return collect_sorted_values(
        warehouse.read(REQUESTS).filter("status = 'PENDING'"), "record_id"
    )


def progress(warehouse, process_name: str = "MAIN") -> tuple:
    row = get_control_row(warehouse, process_name)
    return row.last_success_run, row.process_status


def test_single_run_end_to_end(load, warehouse):
    other_control_row = get_control_row(warehouse, "OTHER")
    load.run(NOW)

    assert collect_row_counts(warehouse.read(STAGING)) == {
        (key, NOW): 1 for key in (2, 3, 4, 6)
    }
    assert (
        set(collect_row_counts(warehouse.read(FACT), *BUSINESS_COLUMNS))
        == EXPECTED_FACT_ROWS
    )
    assert collect_row_counts(warehouse.read(FACT), "inserted_at", "updated_at") == {
        (LONG_AGO, None): 1,
        (LONG_AGO, NOW): 2,
        (NOW, None): 2,
    }
    assert get_control_row(warehouse, "MAIN")[1:] == (
        NOW,
        NOW,
        0,
        "COMPLETED",
        NOW,
        "loader",
    )
    assert get_control_row(warehouse, "OTHER") == other_control_row
    assert pending(warehouse) == [1, 9, 99]
    columns = ("process_name", "step_name", "status", "rows_processed", "extract_from")
    assert get_audit_trail(warehouse, *columns) == [
        ("MAIN", "OPEN RUN", "IN_PROGRESS", 0, CHANGE_TIMES[2]),
        ("MAIN", "CLEAR STAGING", "SUCCESS", 0, CHANGE_TIMES[2]),
        ("BATCH_1", "RUN BATCH", "IN_PROGRESS", 0, CHANGE_TIMES[2]),
        ("BATCH_1", "EXTRACT POLICIES", "SUCCESS", 4, CHANGE_TIMES[2]),
        ("BATCH_1", "RUN BATCH", "COMPLETED", 4, CHANGE_TIMES[2]),
        ("LOAD_FACT", "MERGE FACT", "IN_PROGRESS", 0, CHANGE_TIMES[2]),
        ("LOAD_FACT", "MERGE FACT", "COMPLETED", 4, CHANGE_TIMES[2]),
        ("MAIN", "CLOSE RUN", "COMPLETED", 0, None),
    ]


def test_steps_run_separately_and_watermark_advances_on_close(load, warehouse):
    recreate_load(load).open(NOW)
    recreate_load(load).extract("BATCH_1")
    recreate_load(load).extract("BATCH_1")
    recreate_load(load).merge(POLICY_FACT, NOW + timedelta(hours=1))
    assert (
        set(collect_row_counts(warehouse.read(FACT), *BUSINESS_COLUMNS))
        == EXPECTED_FACT_ROWS
    )
    assert warehouse.read(STAGING).count() == 4
    assert (progress(warehouse), pending(warehouse)) == (
        (MARK, "IN_PROGRESS"),
        [1, 3, 6, 9, 99],
    )

    assert recreate_load(load).close(NOW + timedelta(hours=2)) == NOW
    assert (progress(warehouse), pending(warehouse)) == ((NOW, "COMPLETED"), [1, 9, 99])


@pytest.mark.parametrize(
    "table", [CONTROL, STAGING, FACT, REQUESTS], ids=lambda table: table.name
)
def test_rerun_recovers_from_publish_failure(load, warehouse, monkeypatch, table):
    def failing_publish(*drafts, **kwargs):
        if any(draft.table == table.name and draft.added for draft in drafts):
            raise OSError("made-up failure")
        Warehouse.publish(warehouse, *drafts, **kwargs)

    monkeypatch.setattr(warehouse, "publish", failing_publish)
    with raises_injected_failure():
        load.run(NOW)
    assert (progress(warehouse)[0], pending(warehouse)) == (MARK, [1, 3, 6, 9, 99])
    assert get_audit_trail(warehouse)[-1][1] == "FAILED"

    recreate_load(load).run(NOW)
    assert collect_row_counts(warehouse.read(FACT), *BUSINESS_COLUMNS) == dict.fromkeys(
        EXPECTED_FACT_ROWS, 1
    )
    assert progress(warehouse) == (NOW, "COMPLETED")
    assert (("OPEN RUN", "WARNING") in get_audit_trail(warehouse)) == (
        table is not CONTROL
    )


def test_merge_failure_during_write_leaves_fact_unchanged(load, tables, warehouse):
    before = collect_row_counts(warehouse.read(FACT))
    load.extract_all(load.open(NOW))
    tables.failing.add("policies")
    with raises_injected_failure():
        load.merge(POLICY_FACT, NOW)
    assert collect_row_counts(warehouse.read(FACT)) == before
    assert get_audit_trail(warehouse)[-1] == ("MERGE FACT", "FAILED")


@pytest.mark.parametrize("limit", ["64m", "1"])
def test_merge_fails_on_duplicate_source_key(spark, load, tables, warehouse, limit):
    tables.records["policies"].append({"policy_id": 3, "changed_at": LONG_AGO})
    broadcast_config = configured(spark, {"spark.tideload.broadcastLimit": limit})
    with broadcast_config, pytest.raises(Exception, match="DUPLICATE_KEY"):
        load.run(NOW)
    assert collect_sorted_values(warehouse.read(FACT), "policy_id") == [1, 2, 6]


def test_merge_reads_source_as_of_merge_time(load, tables, warehouse):
    load.extract_all(load.open(NOW))
    tables.records["policies"] = [{"policy_id": 3, "agent_id": 30, "changed_at": NOW}]
    assert load.merge(POLICY_FACT, NOW).affected == 1
    agent_by_policy = dict(
        warehouse.read(FACT).select("policy_id", "agent_id").collect()
    )
    assert agent_by_policy == {1: 1, 2: 1, 3: 30, 6: 1}


def test_steps_require_active_run(load, warehouse):
    before = warehouse.folders()
    with raises_load_error("NO_ACTIVE_RUN"):
        load.extract("BATCH_1")
    with raises_load_error("NO_ACTIVE_RUN"):
        load.merge(POLICY_FACT, NOW)
    with raises_load_error("INVALID_CLOSE"):
        load.close(NOW)
    assert warehouse.folders() == before
    assert [status for _, status in get_audit_trail(warehouse)] == ["FAILED"] * 3


def test_open_rejects_invalid_control_row(load, warehouse):
    append_records(warehouse, CONTROL, [process("OTHER", MARK)])
    before = warehouse.folders()
    with raises_load_error("CLOCK_BEHIND"):
        load.run(MARK)
    with raises_load_error("MISSING_WATERMARK"):
        recreate_load(load, "main").run(NOW)
    with raises_load_error("DUPLICATE_WATERMARK"):
        recreate_load(load, "OTHER").run(NOW)
    assert warehouse.folders() == before


def test_empty_delta_clears_staging(load, tables, warehouse):
    load.extract_all(load.open(NOW))
    tables.records["policies"] = []
    load.extract("BATCH_1")
    assert warehouse.read(STAGING).count() == 0


def test_seeded_run_loads_only_manually_staged_keys(spark, load, warehouse):
    load.process.configure(-1, NOW)
    load.staging(POLICY_SOURCE).seed(spark.sql("VALUES 7, 7, 99, NULL"), NOW)
    load.run(MARK - timedelta(days=1))

    assert collect_sorted_values(warehouse.read(FACT), "policy_id") == [1, 2, 6, 7]
    assert warehouse.read(STAGING).count() == 4
    assert progress(warehouse) == (MARK + timedelta(seconds=1), "COMPLETED")
    assert get_control_row(warehouse, "MAIN").chunk_days == -1
    assert {("OPEN RUN", "WARNING"), ("SKIP BATCH", "COMPLETED")} <= set(
        get_audit_trail(warehouse)
    )
    with pytest.raises(ValueError, match="seeded"):
        load.catch_up(NOW)


def test_resumed_backfill_matches_single_run(load, warehouse):
    recreate_load(load, "OTHER").process.configure(50, NOW)
    recreate_load(load, "OTHER").run(NOW)
    reports = recreate_load(load, "OTHER").catch_up(NOW)
    assert [report.window.extract_to for report in reports] == [
        LONG_AGO + timedelta(days=100),
        NOW,
    ]
    reloaded_df = warehouse.read(FACT).filter("agent_id = 2")
    assert collect_sorted_values(reloaded_df, "policy_id") == [1, 2, 3, 4, 6, 7, 9]
    assert recreate_load(load, "OTHER").catch_up(NOW) == []


def test_request_enqueued_mid_run_is_processed_by_next_run(spark, load, warehouse):
    later = NOW + timedelta(minutes=5)
    run = load.open(NOW)
    RequestQueue(warehouse).enqueue(
        spark.sql("VALUES 2, 8"), POLICY_SOURCE, later, "someone"
    )
    load.load(run, later)
    load.close(later)
    assert pending(warehouse) == [1, 2, 8, 9, 99]

    load.run(later)
    assert pending(warehouse) == [1, 9, 99]
    assert 8 in collect_sorted_values(warehouse.read(FACT), "policy_id")


def test_close_can_complete_unserved_requests_and_rewrites_only_its_batches(
    load, warehouse
):
    before = set(warehouse.snapshot(REQUESTS).folders)
    recreate_load(load, served_only=False).run(NOW)
    assert pending(warehouse) == [1, 9]
    assert (
        len(before) == 3
        and len(before & set(warehouse.snapshot(REQUESTS).folders)) == 2
    )


def test_seeded_batch_keeps_staging_and_advances_watermark_by_1s(
    spark, load, tables, warehouse
):
    append_records(warehouse, CONTROL, [process("BATCH_1", MARK, chunk_days=-1)])
    staging = SourceStaging(warehouse, POLICY_SOURCE, "BATCH_1")
    staging.seed(spark.sql("VALUES 7"), LONG_AGO)
    run_batches(tables, warehouse, POLICY_LOAD, NOW)
    assert collect_row_counts(staging.read()) == {(7, LONG_AGO): 1}
    assert collect_sorted_values(warehouse.read(FACT), "policy_id") == [1, 2, 6, 7]
    assert progress(warehouse, "BATCH_1") == (MARK + timedelta(seconds=1), "COMPLETED")
    assert ("SKIP BATCH", "COMPLETED") in get_audit_trail(warehouse)


def test_audit_log_reports_reflect_actual_failure_and_recovery(load, tables, warehouse):
    load.extract_all(load.open(NOW))
    tables.failing.add("policies")
    with raises_injected_failure():
        load.merge(POLICY_FACT, NOW)
    tables.failing.clear()
    load.run(NOW)

    audit_df = load.audit.by_owner()
    history = sorted(runs.run_history(audit_df).collect())
    assert [(run.process_name, *run[-3:]) for run in history] == [
        ("MAIN", "FAILED", 4, 0),
        ("MAIN", "COMPLETED", 4, 4),
    ]
    (outage,) = runs.outages(audit_df).collect()
    assert (outage.failed_step, outage.recovered_at) == (
        "MERGE FACT",
        history[1].ended_at,
    )
    unfinished_df = runs.get_step_progress(load.audit.read()).filter("NOT finished")
    assert collect_row_counts(unfinished_df) == {
        ("MAIN", 1, "LOAD_FACT", False, None, CHANGE_TIMES[2], NOW): 1
    }


def test_failed_batch_preserves_progress_of_other_batches(load, tables, warehouse):
    failed_control_row = process("BATCH_1", MARK, process_status="FAILED")
    append_records(warehouse, CONTROL, [failed_control_row, process("BATCH_2", MARK)])
    tables.failing.add("claim_activities")
    with raises_injected_failure():
        run_batches(tables, warehouse, NIGHTLY_LOAD, NOW)

    assert progress(warehouse, "BATCH_1") == (NOW, "COMPLETED")
    assert progress(warehouse, "BATCH_2") == (MARK, "IN_PROGRESS")
    assert (
        set(collect_row_counts(warehouse.read(FACT), *BUSINESS_COLUMNS))
        == EXPECTED_FACT_ROWS
    )
    assert pending(warehouse) == [1, 9, 99]
    assert set(get_audit_trail(warehouse, "process_name", "step_name", "status")) >= {
        ("BATCH_1", "OPEN RUN", "WARNING"),
        ("BATCH_2", "EXTRACT CLAIM_ACTIVITIES", "FAILED"),
        ("BATCH_3", "OPEN RUN", "FAILED"),
    }


def test_staging_is_cleaned_only_between_runs(load, warehouse):
    load.extract_all(load.open(NOW))
    with raises_load_error("RUN_ACTIVE"):
        clean_staging(warehouse, "MAIN")
    assert warehouse.read(STAGING).count() == 4
    assert get_audit_trail(warehouse)[-1] == ("CLEAN STAGING", "FAILED")

    load.close(NOW)
    before = warehouse.folders()
    clean_staging(warehouse, "MAIN")
    assert warehouse.folders() == before | {STAGING.name: ()}
    assert warehouse.read(STAGING).columns == ["record_id", "extracted_at"]


def test_staging_is_isolated_between_interleaved_processes(load, warehouse):
    load.extract_all(load.open(NOW))
    recreate_load(load, "OTHER").open(NOW)
    clean_staging(warehouse, "OTHER", guarded=False)
    recreate_load(load).merge(POLICY_FACT, NOW)
    assert (
        set(collect_row_counts(warehouse.read(FACT), *BUSINESS_COLUMNS))
        == EXPECTED_FACT_ROWS
    )


@pytest.mark.parametrize("failing", ["policies", "claim_activities"])
def test_run_closes_only_when_both_facts_are_loaded(load, tables, warehouse, failing):
    tables.records["claims"] = [
        {"claim_no": key, "changed_at": LONG_AGO} for key in "AB"
    ]
    tables.records["claim_activities"] = [
        {"claim_no": key, "changed_at": MARK} for key in "AAZ"
    ]
    append_records(
        warehouse,
        CLAIM_FACT.table,
        [{"claim_no": key, "activity_count": 0} for key in "AB"],
    )
    multi_fact_load = IncrementalLoad(tables, warehouse, WAREHOUSE_LOAD, "MAIN")

    def extract_then_inject_failure(run):
        staged = IncrementalLoad.extract_all(multi_fact_load, run)
        tables.failing.add(failing)
        return staged

    with pytest.MonkeyPatch.context() as patch, raises_injected_failure():
        patch.setattr(multi_fact_load, "extract_all", extract_then_inject_failure)
        multi_fact_load.run(NOW)
    assert (progress(warehouse), pending(warehouse)) == (
        (MARK, "IN_PROGRESS"),
        [1, 3, 6, 9, 99],
    )

    tables.failing.clear()
    multi_fact_load.run(NOW)
    assert collect_row_counts(warehouse.read(FACT), *BUSINESS_COLUMNS) == dict.fromkeys(
        EXPECTED_FACT_ROWS, 1
    )
    claims = collect_row_counts(
        warehouse.read(CLAIM_FACT.table), "claim_no", "activity_count"
    )
    assert claims == {("A", 2): 1, ("B", 0): 1}


def write_input_tables(input_dir, days_behind: int, chunk_days: int) -> str:
    """Write the Parquet input tables and return their directory.

    Policy n changed n days before `plan_settings.NOW`. Policy 9 was requested before that
    cutoff and policy 8 after it.
    """
    now, day = plan_settings.NOW, timedelta(days=1)
    table_records = (
        (POLICIES, [{"policy_id": n, "changed_at": now - n * day} for n in range(10)]),
        (
            CONTROL,
            [process("DELTA_MAIN", now - days_behind * day, chunk_days=chunk_days)],
        ),
        (REQUESTS, [request(9), request(8, requested_at=now + day)]),
        (FACT, []),
    )
    for table, records in table_records:
        pq.write_table(table.to_arrow(records), input_dir / f"{table.name}.parquet")
    return str(input_dir)


@pytest.mark.parametrize(
    ("chunk_days", "keys"), [(0, [1, 2, 3, 9]), (1, [3, 9]), (-1, [])]
)
def test_previews_match_staged_keys(spark, tmp_path, chunk_days, keys):
    input_dir = write_input_tables(tmp_path, 3, chunk_days)
    tables, warehouse = plan_settings.create_workspace(
        spark, input_dir, CONTROL, REQUESTS
    )
    load = IncrementalLoad(tables, warehouse, POLICY_LOAD, "DELTA_MAIN")
    load.extract_all(load.open(plan_settings.NOW))
    assert (
        collect_sorted_values(load.staging(POLICY_SOURCE).read(), "record_id") == keys
    )
    assert (
        collect_sorted_values(steps.keys_to_refresh(spark, input_dir), "record_id")
        == keys
    )
    assert (
        collect_sorted_values(steps.staged_rows(spark, input_dir), "policy_id") == keys
    )
    assert (
        collect_sorted_values(steps.changed_rows(spark, input_dir), "policy_id")
        == keys[:-1]
    )


@pytest.mark.parametrize("days_behind", [3, -4])
def test_nightly_plan_rejects_chunk_days_below_minus_one(spark, tmp_path, days_behind):
    with raises_load_error("CLOCK_BEHIND"):
        loads.incremental_load(spark, write_input_tables(tmp_path, days_behind, -5))


def test_load_model_rejects_fact_with_missing_source():
    with pytest.raises(ValueError, match="driven"):
        LoadModel(NIGHTLY_LOAD.sources[1:], NIGHTLY_LOAD.facts)
