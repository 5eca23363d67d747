"""Tests that each fact merge updates summary tables incrementally, without a full recompute."""

from dataclasses import replace
from decimal import Decimal

import pytest

from tests.comparing import collect_row_counts
from tests.helpers import (
    InMemoryTables,
    at,
    get_control_row,
    append_records,
    raises_injected_failure,
    process,
)
from tideload.insurance import POLICIES, POLICY_FACT, POLICY_LOAD, SALES_SUMMARY
from tideload.jobs.facts import build_summary, merge_rows
from tideload.jobs.incremental import IncrementalLoad
from tideload.operators.summaries import SummaryTable
from tideload.sources.schemas import CONTROL
from tideload.sources.tables import Clustering, Table

MARK, NOW = at("2026-04-15"), at("2026-04-16")


def policies(*rows: tuple) -> list[dict]:
    return [
        dict(
            policy_id=key,
            agent_id=agent,
            premium=premium and Decimal(premium),
            changed_at=MARK,
        )
        for key, agent, premium in rows
    ]


def totals(warehouse) -> dict:
    rows = warehouse.read(SALES_SUMMARY.table).collect()
    assert len({row.agent_id for row in rows}) == len(rows)
    return {row.agent_id: (row.policy_count, row.premium_total) for row in rows}


@pytest.fixture
def built(warehouse):
    append_records(
        warehouse,
        POLICY_FACT.table,
        policies((1, 7, 10), (2, 7, 5), (3, 8, 1), (4, None, None)),
    )
    build_summary(warehouse, POLICY_FACT, SALES_SUMMARY)


@pytest.mark.usefixtures("built")
def test_merge_moves_policies_between_groups_and_drops_empty_groups(spark, warehouse):
    def merge_policies(*rows: tuple) -> tuple:
        merge_rows(
            warehouse, POLICY_FACT, POLICIES.to_frame(spark, policies(*rows)), NOW
        )
        return warehouse.snapshot(SALES_SUMMARY.table).folders

    assert totals(warehouse) == {7: (2, 15), 8: (1, 1), None: (1, 0)}
    folders = merge_policies((2, 7, None), (3, None, 4), (5, 9, -2))
    assert totals(warehouse) == {7: (2, 10), None: (2, 4), 9: (1, -2)}
    assert merge_policies((1, 7, 10)) == folders


@pytest.mark.parametrize("stops_at", ["policy_fact", "load_control"])
@pytest.mark.usefixtures("built")
def test_rerun_after_failure_does_not_double_count_changes(
    spark, warehouse, monkeypatch, stops_at
):
    def publish_or_fail(*drafts, publish=warehouse.publish, **options):
        if any(draft.table == stops_at for draft in drafts):
            raise OSError("made-up failure")
        publish(*drafts, **options)

    append_records(warehouse, CONTROL, [process("NIGHTLY", MARK)])
    tables = InMemoryTables(spark, policies=policies((1, 8, 20), (5, 8, 3)))
    load = IncrementalLoad(tables, warehouse, POLICY_LOAD, "NIGHTLY")
    run = load.open(NOW)
    with monkeypatch.context() as patch, raises_injected_failure():
        patch.setattr(warehouse, "publish", publish_or_fail)
        load.load(run, NOW)
        load.close(NOW)
    recomputed_df = SALES_SUMMARY.of(warehouse.read(POLICY_FACT.table))
    assert collect_row_counts(
        warehouse.read(SALES_SUMMARY.table)
    ) == collect_row_counts(recomputed_df)
    assert get_control_row(warehouse, "NIGHTLY").last_success_run == MARK

    load.run(NOW)
    assert totals(warehouse) == {7: (1, 5), 8: (3, 24), None: (1, 0)}


def test_merge_rewrites_only_summary_files_of_affected_groups(
    spark, warehouse, no_broadcast
):
    small_files_table = replace(
        SALES_SUMMARY.table, clustering=Clustering("agent_id", max_rows=20)
    )
    summary = replace(SALES_SUMMARY, table=small_files_table)
    fact = replace(POLICY_FACT, summaries=(summary,))
    append_records(
        warehouse, fact.table, policies(*((key, key // 2, 1) for key in range(200)))
    )
    build_summary(warehouse, fact, summary)
    files_before = set(warehouse.read(summary.table).inputFiles())

    merge_rows(warehouse, fact, POLICIES.to_frame(spark, policies((0, 55, 3))), NOW)
    summary_df = warehouse.read(summary.table)
    assert (len(files_before), len(files_before - set(summary_df.inputFiles()))) == (
        10,
        2,
    )
    assert collect_row_counts(summary_df) == collect_row_counts(
        summary.of(warehouse.read(fact.table))
    )


def test_rejects_floating_point_measures_and_unregistered_summaries(warehouse):
    with pytest.raises(ValueError, match="exactly"):
        SummaryTable(
            Table("shares", {"n": "bigint", "share": "double"}),
            "n",
            {"share": "premium"},
        )
    with pytest.raises(ValueError, match="current"):
        build_summary(warehouse, replace(POLICY_FACT, summaries=()), SALES_SUMMARY)
