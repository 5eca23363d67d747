"""Tests for Spark physical plans: predicate pushdown, pruning and join strategies."""

import re
from dataclasses import replace

import pytest

from tests.comparing import assert_matches_sql
from tests.helpers import at, configured, get_query_plan
from tideload.functions.times import TimeWindow
from tideload.insurance import DELTA_MAIN, POLICY_FACT, POLICY_LOAD, POLICY_SOURCE
from tideload.operators.changes import changed_keys
from tideload.operators.facts import staged_rows, upsert_fact
from tideload.operators.joins import store
from tideload.plans import loads_sql
from tideload.plans.workspace import (
    NEXT_MORNING,
    NOW,
    create_full_queue_load,
    create_workspace,
)
from tideload.sources import archive, layouts
from tideload.sources.schemas import AUDIT_LOG, CONTROL, REQUESTS
from tideload.sources.tables import Clustering, ParquetTables

WINDOW = TimeWindow(at("2025-09-13 01:45"), NOW)


@pytest.fixture
def tables(spark, data_dir):
    return ParquetTables(spark, str(data_dir / "sf0.01"))


@pytest.fixture
def keys(tables):
    return store(changed_keys(tables, POLICY_SOURCE, WINDOW).toDF("policy_id"))


@pytest.fixture
def only_measured_broadcasts(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        yield


def get_plan_operators(df) -> str:
    """Return the plan's operator names in top-down order, excluding Project and Filter."""
    names = re.findall(
        r"^[ :+*-]*(\w+)", get_query_plan(df).split("\n\n")[0], re.MULTILINE
    )
    return " ".join(name for name in names if name not in ("Project", "Filter"))


def test_extraction_pushes_down_window_filter_and_prunes_columns(tables):
    plan = get_query_plan(changed_keys(tables, POLICY_SOURCE, WINDOW))
    assert "GreaterThanOrEqual(changed_at,2025-09-13T01:45)" in plan
    assert "LessThan(changed_at,2025-09-16T02:00)" in plan
    assert "ReadSchema: struct<policy_id:bigint,changed_at:timestamp_ntz>" in plan


def test_archive_scan_skips_days_before_first_missing_day(spark, tmp_path, monkeypatch):
    plans, source_path = [], str(tmp_path / "_source")
    monkeypatch.setattr(
        archive, "gather", lambda df, _: plans.append(get_query_plan(df)) or df
    )
    entries = [{"run_timestamp": ts} for ts in (WINDOW.extract_from, NOW)]
    AUDIT_LOG.to_frame(spark, entries).write.parquet(source_path)
    (tmp_path / "13-09-2025").mkdir()

    daily_archive = archive.DayArchive(spark, str(tmp_path), AUDIT_LOG, "run_timestamp")
    daily_archive.add_missing_days(spark.read.parquet(source_path))
    assert "GreaterThanOrEqual(run_timestamp,2025-09-16T00:00)" in plans[0]


@pytest.mark.usefixtures("only_measured_broadcasts")
def test_small_delta_avoids_full_shuffle_of_source_and_fact(tables, keys):
    delta_df = staged_rows(tables, POLICY_FACT, keys)
    plan = get_plan_operators(
        upsert_fact(tables.read(POLICY_FACT.table), delta_df, POLICY_FACT, NOW, keys)
    )
    assert plan.count("BroadcastHashJoin Scan") == 3
    assert " Exchange Scan" not in plan


def test_large_delta_broadcasts_only_key_filter(tables, no_broadcast, keys):
    delta_df = staged_rows(tables, POLICY_FACT, keys)
    merged_df = upsert_fact(
        tables.read(POLICY_FACT.table), delta_df, POLICY_FACT, NOW, keys
    )
    broadcast_cols = re.findall(
        r"\) BroadcastExchange\nInput .*: \[(\w+)", get_query_plan(merged_df)
    )
    assert broadcast_cols == ["_block"] * 3


def test_delta_above_filter_limit_uses_no_broadcast(spark, tables, no_broadcast, keys):
    with configured(spark, {"spark.tideload.filterLimit": "16"}):
        delta_df = staged_rows(tables, POLICY_FACT, keys)
        merged_df = upsert_fact(
            tables.read(POLICY_FACT.table), delta_df, POLICY_FACT, NOW, keys
        )
    assert "Broadcast" not in get_plan_operators(merged_df)


@pytest.mark.parametrize("max_rows", [500, 4000])
@pytest.mark.usefixtures("no_broadcast")
def test_clustered_fact_has_no_shuffle_between_join_and_write(
    spark, tables, monkeypatch, max_rows
):
    table = replace(
        POLICY_FACT.table, clustering=Clustering("policy_id", max_rows=max_rows)
    )
    model = replace(POLICY_LOAD, facts=(replace(POLICY_FACT, table=table),))
    _, warehouse = create_workspace(spark, tables.folder, CONTROL, REQUESTS, table)
    load = create_full_queue_load(tables, warehouse, model, DELTA_MAIN)
    load.load(load.open(NOW), NOW)

    plans, original_write = {}, layouts.write

    def capture_plan_and_write(target_table, df, path):
        plans[target_table.name] = get_plan_operators(df).split()
        return original_write(target_table, df, path)

    monkeypatch.setattr(layouts, "write", capture_plan_and_write)
    load.run(NEXT_MORNING)

    merge_plan = plans[table.name]
    assert [
        merge_plan.count(name) for name in ("Scan", "Exchange", "SortMergeJoin")
    ] == [2, 2, 1]
    assert merge_plan.index("SortMergeJoin") < merge_plan.index("Exchange")
    assert_matches_sql(
        warehouse.read(table), loads_sql.INCREMENTAL_LOAD_RESTART, tables.folder
    )
