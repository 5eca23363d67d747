"""Tests for partitioned fact tables, fact tables with rollups, and change feed loads."""

from dataclasses import replace
from datetime import timedelta
from decimal import Decimal

import pytest

from tests.comparing import collect_row_counts, collect_sorted_values
from tests.helpers import (
    InMemoryTables,
    at,
    get_audit_trail,
    get_control_row,
    append_records,
    raises_injected_failure,
    process,
)
from tideload.insurance import (
    CLAIM_FACT,
    MONTHLY_POLICY_FACT,
    POLICIES,
    POLICY_FACT,
    POLICY_FEED,
    POLICY_RULES,
)
from tideload.jobs.facts import merge_keys, merge_rows
from tideload.jobs.feed import FeedLoad
from tideload.jobs.process import Process, WatermarkPurpose
from tideload.operators.joins import measure_size
from tideload.sources.schemas import CONTROL

MARK = at("2026-04-15 22:00")
NOW = at("2026-04-16 01:00")
JANUARY, FEBRUARY, MARCH = (at(f"2026-0{month}-15") for month in (1, 2, 3))
MONTHLY_TABLE = MONTHLY_POLICY_FACT.table


def refuse_to_publish(*drafts, counters=None):
    raise OSError("made-up failure")


def get_folders_by_month(warehouse) -> dict[str, str]:
    return {
        folder.rpartition("=")[2]: folder
        for folder in warehouse.snapshot(MONTHLY_TABLE).folders
    }


def build_policy_records(*key_date_pairs, **overrides) -> list[dict]:
    return [
        {"policy_id": key, "signed_at": signed_at} | overrides
        for key, signed_at in key_date_pairs
    ]


def test_merge_rewrites_only_affected_partitions_and_keeps_rows_in_original_partition(
    spark, warehouse, monkeypatch
):
    append_records(
        warehouse,
        MONTHLY_TABLE,
        build_policy_records((1, JANUARY), (2, JANUARY), (3, FEBRUARY), (4, MARCH)),
    )
    before = get_folders_by_month(warehouse)
    delta_df = POLICIES.to_frame(
        spark, build_policy_records((1, FEBRUARY), (5, MARCH), (6, None), agent_id=9)
    )

    with monkeypatch.context() as patch, raises_injected_failure():
        patch.setattr(warehouse, "publish", refuse_to_publish)
        merge_rows(warehouse, MONTHLY_POLICY_FACT, delta_df, NOW)
    report = merge_rows(warehouse, MONTHLY_POLICY_FACT, delta_df, NOW)

    after = get_folders_by_month(warehouse)
    assert [month for month in after if after[month] == before.get(month)] == [
        "2026-02"
    ]
    assert (report.updated, report.inserted) == (1, 2)
    fact_rows = collect_row_counts(
        warehouse.read(MONTHLY_TABLE), "policy_id", "signed_at", "agent_id"
    )
    assert sorted(fact_rows.elements()) == [
        (1, JANUARY, 9),
        (2, JANUARY, None),
        (3, FEBRUARY, None),
        (4, MARCH, None),
        (5, MARCH, 9),
        (6, None, 9),
    ]


def test_attached_files_are_partitioned_on_first_merge(spark, warehouse, tmp_path):
    external_path = str(tmp_path / "given")
    MONTHLY_TABLE.to_frame(
        spark, build_policy_records((1, JANUARY), (2, FEBRUARY))
    ).write.parquet(external_path)
    warehouse.attach(MONTHLY_TABLE, external_path)
    tables = InMemoryTables(
        spark, policies=build_policy_records((1, MARCH), (3, MARCH))
    )
    keys = measure_size(spark.range(2).toDF("policy_id"))
    merge_keys(tables, warehouse, MONTHLY_POLICY_FACT, keys, NOW)
    assert sorted(get_folders_by_month(warehouse)) == ["2026-01", "2026-02"]
    assert collect_sorted_values(warehouse.read(MONTHLY_TABLE), "policy_id") == [1, 2]


@pytest.mark.parametrize("staged", [0, 1], ids=["no keys", "a deleted key"])
def test_empty_delta_writes_nothing(spark, warehouse, staged):
    append_records(warehouse, POLICY_FACT.table, build_policy_records((0, JANUARY)))
    before = warehouse.folders()
    keys = measure_size(spark.range(staged).toDF("policy_id"))
    assert (
        merge_keys(InMemoryTables(spark), warehouse, POLICY_FACT, keys, NOW).affected
        == 0
    )
    assert (warehouse.folders(), warehouse.unused()) == (before, [])


def test_rejects_unknown_updatable_column():
    with pytest.raises(ValueError, match="premum"):
        replace(POLICY_FACT, updatable=("premum",))


def test_rollups_are_recomputed_from_all_child_rows(spark, warehouse):
    activities = [
        {"claim_no": "A", "amount": Decimal(5)},
        {"claim_no": "A"},
        {"claim_no": "a"},
    ]
    claims = [{"claim_no": "A"}, {"claim_no": "B"}]
    tables = InMemoryTables(spark, claims=claims, claim_activities=activities)

    def refresh_rollups(keys_sql: str) -> set:
        merge_keys(
            tables,
            warehouse,
            CLAIM_FACT,
            measure_size(spark.sql(keys_sql).toDF("claim_no")),
            NOW,
        )
        fact_df = warehouse.read(CLAIM_FACT.table)
        return set(
            collect_row_counts(fact_df, "claim_no", "activity_count", "amount_total")
        )

    assert refresh_rollups("VALUES 'A', 'B', 'a'") == {("A", 2, 5), ("B", 0, 0)}
    activities.append({"claim_no": "A", "amount": Decimal(-7)})
    assert refresh_rollups("VALUES 'A'") == {("A", 3, -2), ("B", 0, 0)}


@pytest.fixture
def feed_load(spark, warehouse):
    def build_version(version_id: int, **overrides) -> dict:
        defaults = {
            "policy_id": 1,
            "agent_id": version_id,
            "changed_at": MARK,
            "committed_at": MARK,
        }
        return {"version_id": version_id} | defaults | overrides

    versions = [
        build_version(1),
        build_version(2),
        build_version(2),
        build_version(3, premium=Decimal(-1), policy_status="active"),
        build_version(4, committed_at=NOW),
        build_version(5, committed_at=MARK - timedelta(microseconds=1)),
    ]
    append_records(warehouse, CONTROL, [process("FEED", MARK)])
    tables = InMemoryTables(spark, policy_versions=versions)
    return FeedLoad(tables, warehouse, POLICY_FEED, POLICY_FACT, POLICY_RULES, "FEED")


def test_invalid_versions_are_quarantined_before_selecting_latest_version(
    feed_load, warehouse
):
    feed_load.run(NOW)
    assert collect_sorted_values(warehouse.read(POLICY_FACT.table), "agent_id") == [2]
    quarantined_rows = collect_row_counts(
        warehouse.read(feed_load.quarantine), "version_id", "broken_rules"
    )
    assert quarantined_rows == {(3, "status_list,premium_range"): 1}
    assert get_control_row(warehouse, "FEED").last_success_run == NOW
    assert get_audit_trail(warehouse, "step_name", "rows_processed")[1:4] == [
        ("READ FEED", 4),
        ("QUARANTINE", 1),
        ("MERGE FACT", 1),
    ]


def test_feed_load_retry_does_not_duplicate_quarantined_rows(
    feed_load, warehouse, monkeypatch
):
    Process(warehouse, "FEED").claim(WatermarkPurpose.FEED_LOAD)
    with monkeypatch.context() as patch, raises_injected_failure():
        patch.setattr(warehouse, "publish", refuse_to_publish)
        feed_load.run(NOW)
    assert get_control_row(warehouse, "FEED").last_success_run == MARK
    feed_load.run(NOW)
    assert warehouse.read(feed_load.quarantine).count() == 1


def test_feed_load_preserves_watermark_when_clock_is_behind(feed_load, warehouse):
    for now in (NOW, MARK - timedelta(days=1), NOW):
        feed_load.run(now)
        assert get_control_row(warehouse, "FEED").last_success_run == NOW
    assert warehouse.read(feed_load.quarantine).count() == 1
