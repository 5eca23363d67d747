"""Tests for the CLI as invoked by a scheduler or an operator."""

import pytest

from tests.comparing import (
    assert_matches_sql,
    database,
    collect_row_counts,
    collect_sorted_values,
)
from tests.helpers import at, get_control_row
from tideload.cli import STREAMS, main
from tideload.insurance import CLAIM_FACT, ORDER_TARGET, POLICY_FACT, SALES_SUMMARY
from tideload.operators.facts import AUDIT_TIMESTAMP_COLUMNS
from tideload.plans import (
    appends_sql,
    extraction_sql,
    facts_sql,
    loads_sql,
    scheduling_sql,
)
from tideload.sources.schemas import REQUESTS, SHARED_STAGING
from tideload.streaming.monitoring import PROCESS_STATUS

NOW = "2025-09-16T02:00"


@pytest.fixture
def tables(data_dir):
    return data_dir / "sf0.001"


@pytest.fixture
def call(warehouse, tables, capsys):
    def run_command(command: str, now: str = NOW) -> str:
        path_args = ["--tables", str(tables), "--warehouse", warehouse.folder.path]
        main([*command.split(), *path_args, "--now", now])
        return capsys.readouterr().out

    for name in ("load_control", "reload_requests", "policy_fact"):
        run_command(f"attach {tables / name}.parquet --table {name}")
    return run_command


def test_nightly_load_step_by_step(call, warehouse, tables):
    assert call("open-run") == "2025-09-13 01:45:00 to 2025-09-16 02:00:00\n"
    assert call("extract BATCH_1 --complete-all").startswith("POLICIES: ")
    assert "CLAIMS: " in call("extract BATCH_2")
    with pytest.raises(SystemExit, match="^RUN_ACTIVE"):
        call("clean")
    call("merge")
    assert call("close-run") == "2025-09-16 02:00:00\n"
    assert_matches_sql(
        warehouse.read(POLICY_FACT.table), loads_sql.INCREMENTAL_LOAD, tables
    )
    assert warehouse.read(CLAIM_FACT.table).count() > 0
    assert "COMPLETED" in call("audit runs") and "LOAD_FACT" in call("audit progress")
    call("compact --table claim_fact")
    call("clean")
    assert "staging_policies" in call("unused")


def test_new_process_is_seeded_then_backfilled(call, warehouse, tables):
    call("configure --process NEW --chunk-days -1 --first-mark 2025-09-01")
    call(f"seed POLICIES {tables}/claims.parquet policy_id --process NEW")
    assert "to 2025-09-01 00:00:01" in call("run --process NEW")
    call("configure --process NEW --chunk-days 10")
    assert call("backfill --process NEW").count("policy_fact") == 2
    assert get_control_row(warehouse, "NEW").last_success_run == at(NOW)


def test_abandoned_run_preserves_watermark_for_next_load(call, warehouse, tables):
    call("open-run")
    call("abandon")
    control_row = get_control_row(warehouse, "DELTA_MAIN")
    assert control_row[1:5] == (at("2025-09-13 02:00"), None, 0, "COMPLETED")
    call("load-feed")
    call("restore-marks")
    watermarks = [
        get_control_row(warehouse, name).last_success_run
        for name in ("DELTA_MAIN", "FEED_LOAD")
    ]
    assert watermarks == [at("2025-09-13 02:00"), at(NOW)]
    assert_matches_sql(
        warehouse.read(POLICY_FACT.table), facts_sql.VALIDATED_FEED_MERGE, tables
    )


def test_other_commands_do_not_cause_nightly_load_to_miss_changes(
    call, warehouse, tables
):
    for command in ("load-feed", "stage-keys shared", "load-history"):
        with pytest.raises(SystemExit, match="^FOREIGN_MARK"):
            call(f"{command} --process DELTA_MAIN")
        call(command)
    with pytest.raises(SystemExit, match="^FOREIGN_MARK"):
        call("load-feed --process KEY_EXTRACT")
    call("run --complete-all")

    claims_df = warehouse.read(CLAIM_FACT.table).drop(*AUDIT_TIMESTAMP_COLUMNS)
    assert_matches_sql(claims_df, facts_sql.CLAIM_FACT_REFRESH, tables)
    columns = ["policy_id", *POLICY_FACT.updatable]
    upserted_sql = f"FROM ({loads_sql.INCREMENTAL_LOAD}) WHERE '{NOW}' IN (inserted_at, updated_at)"
    with database(tables) as connection:
        expected = set(
            connection.sql(f"SELECT {', '.join(columns)} {upserted_sql}").fetchall()
        )
    assert (
        set()
        < expected
        <= set(collect_row_counts(warehouse.read(POLICY_FACT.table), *columns))
    )


def test_fetch_of_cascaded_keys_matches_between_sources_and_replicas(call):
    call("stage-keys cascading")
    call("copy-sources")
    fetch_output = call("fetch")
    assert "CLAIMS: 0" not in fetch_output and fetch_output == call(
        "fetch --from-copies"
    )
    assert call("copy-sources --verify").count(": 0 rows written") == 3


def test_nightly_load_from_replicas_produces_same_facts(call, warehouse, tables):
    call("run --complete-all --from-copies")
    assert {"policies_by_policy_id", "claims_by_claim_no"} <= warehouse.folders().keys()
    assert_matches_sql(
        warehouse.read(POLICY_FACT.table), loads_sql.INCREMENTAL_LOAD, tables
    )
    claims_df = warehouse.read(CLAIM_FACT.table).drop(*AUDIT_TIMESTAMP_COLUMNS)
    assert_matches_sql(claims_df, facts_sql.CLAIM_FACT_REFRESH, tables)


def test_summarise_deadlines_and_statistics_commands(call, warehouse):
    call("summarise")
    counts = collect_sorted_values(warehouse.read(SALES_SUMMARY.table), "policy_count")
    assert sum(counts) == warehouse.read(POLICY_FACT.table).count()
    call("deadlines 2025-09-14")
    assert call("statistics --table readiness_verdicts").startswith(
        "refreshed: 2025-09-14 2025"
    )


def test_every_stream_writes_to_warehouse(spark, call, warehouse, tables):
    queued_keys_df = warehouse.read(REQUESTS).selectExpr("record_id AS policy_id")
    policies_df = spark.read.parquet(f"{tables}/policies.parquet")
    key = policies_df.join(queued_keys_df, "policy_id", "left_anti").first().policy_id
    call(f"request POLICIES {key}")
    call("clean")
    for name in STREAMS:
        folders_before = warehouse.folders()
        call(f"stream {name}")
        assert warehouse.folders() != folders_before
    assert (
        warehouse.read(REQUESTS).filter(f"record_id = {key}").first().status
        == "COMPLETED"
    )
    assert collect_sorted_values(warehouse.read(PROCESS_STATUS), "last_step") == [
        "CLEAN STAGING"
    ]


def test_duplicate_request_is_reported(call):
    assert call("request POLICIES 1 2") == ""
    assert call("request POLICIES 2 5000000000") == "2 is already in the queue\n"


def test_stage_keys_and_append_commands(call, warehouse, tables):
    call("stage-keys shared --process KEY_EXTRACT")
    call("append target_orders")
    staged_df = warehouse.read(SHARED_STAGING)
    orders_df = warehouse.read(ORDER_TARGET.table)
    assert_matches_sql(staged_df, extraction_sql.EXTRACT_SHARED_STAGING, tables)
    assert_matches_sql(orders_df, appends_sql.APPEND_ORDERS, tables)
    with pytest.raises(SystemExit, match="^LOAD_FAILED"):
        call("append target_tariffs")


def test_only_completed_days_are_archived(call, tmp_path):
    call("clean")
    assert call(f"archive {tmp_path}", now="2000-01-01") == "created:\nskipped:\n"
    assert call(f"archive {tmp_path}", now="9000-01-01").startswith("created: ")


def test_reporting_commands(spark, call, tables, tmp_path):
    assert call("ready --process NOBODY") == "N\n"
    assert "index_pos" in call("columns APP CLAIMS")
    assert "run_history: Every run" in call("plan")
    call(f"plan readiness_check --output {tmp_path}/flags")
    output_df = spark.read.parquet(f"{tmp_path}/flags")
    assert_matches_sql(output_df, scheduling_sql.READINESS_CHECK, tables)
