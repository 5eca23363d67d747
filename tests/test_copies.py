"""Tests for refreshing clustered replicas: their contents, rewritten files and watermark."""

from datetime import timedelta

import pytest

from tests.comparing import collect_row_counts, collect_sorted_values
from tests.helpers import (
    InMemoryTables,
    at,
    get_audit_trail,
    configured,
    get_control_row,
    append_records,
    create_df,
    raises_injected_failure,
    process,
    raises_load_error,
    request,
    count_shuffled_rows,
)
from tideload.functions.keys import NUMBER
from tideload.functions.times import MICROSECOND, TimeWindow
from tideload.insurance import (
    DELTA_MAIN,
    HOLDER_SOURCE,
    POLICIES,
    POLICY_LOAD,
    POLICY_SOURCE,
    POLICYHOLDERS,
    SOURCE_COPY,
)
from tideload.jobs.copies import CopyRefresh
from tideload.jobs.fetch import KeyedSources, fetch_staged_rows
from tideload.jobs.incremental import IncrementalLoad
from tideload.jobs.process import Process, WatermarkPurpose
from tideload.operators.differences import find_mismatched_keys
from tideload.operators.facts import fetch_rows
from tideload.operators.joins import store
from tideload.sources.schemas import CONTROL, REQUESTS, TYPED_STAGING

LONG_AGO = at("2020-01-01")
FIRST = at("2025-09-15")
SECOND = at("2025-09-16")


def create_replica_refresh(warehouse, tables, *sources) -> CopyRefresh:
    return CopyRefresh(
        tables, KeyedSources(warehouse, sources, max_file_rows=20), SOURCE_COPY
    )


def test_find_mismatched_keys_returns_only_keys_with_differing_rows(spark):
    columns = {"key": "bigint", "one": "string", "other": "string"}
    shared_rows = [(1, "a", "b"), (1, "c", None), (2, "a", "b")]
    source_rows = [
        (2, "a", "b"),
        (3, "a", None),
        (4, "ab", "c"),
        (5, "", ""),
        (None, "a", "b"),
    ]
    replica_rows = [(3, None, "a"), (4, "a", "bc"), (6, None, None), (None, "a", "c")]
    dfs = (
        create_df(spark, columns, rows)
        for rows in (shared_rows + source_rows, replica_rows + shared_rows[::-1])
    )
    mismatches = dict(find_mismatched_keys(*dfs, "key").collect())
    assert mismatches == {2: 2, 3: 1, 4: 1, 5: 1, 6: 0, None: 1}


def test_hot_key_is_partially_aggregated_before_shuffle(spark):
    df = spark.range(100_000, numPartitions=4).selectExpr("id % 2 AS key", "id")
    assert (
        count_shuffled_rows(
            spark, find_mismatched_keys(df, df.filter("id > 0"), "key").collect
        )
        <= 16
    )


def test_incremental_refresh_syncs_tracked_changes_and_verify_syncs_untracked_changes(
    spark, warehouse
):
    policies = [
        {"policy_id": key, "agent_id": 0, "changed_at": LONG_AGO} for key in range(40)
    ]
    refresh = create_replica_refresh(
        warehouse, InMemoryTables(spark, policies=policies), POLICY_SOURCE
    )
    assert refresh.run(FIRST) == {"POLICIES": 40}

    policies[5] |= {"agent_id": 1, "changed_at": FIRST - timedelta(minutes=15)}
    policies[15] |= {"agent_id": 2}
    del policies[35]
    assert refresh.run(SECOND) == {"POLICIES": 10}
    assert collect_sorted_values(refresh.copies.read(POLICIES), "agent_id") == [
        0
    ] * 39 + [1]

    assert refresh.run(FIRST, verify=True) == {"POLICIES": 19}
    assert collect_row_counts(refresh.copies.read(POLICIES)) == collect_row_counts(
        refresh.tables.read(POLICIES)
    )
    assert get_control_row(warehouse, SOURCE_COPY).last_success_run == SECOND


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_refresh_syncs_duplicate_and_null_keys(spark, warehouse, broadcast_threshold):
    keys = [None, None, *range(30), *[7] * 30]
    holders = [
        {"holder_id": key, "surname": str(index)} for index, key in enumerate(keys)
    ]
    refresh = create_replica_refresh(
        warehouse, InMemoryTables(spark, policyholders=holders), HOLDER_SOURCE
    )
    refresh.run(FIRST)
    updated_holders = [*holders[:-1], holders[-1] | {"holder_id": 99}, holders[20]]
    for source_records in (updated_holders, updated_holders[1:], []):
        refresh.tables.records["policyholders"] = source_records
        with configured(
            spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
        ):
            refresh.run(SECOND)
        expected = collect_row_counts(refresh.tables.read(POLICYHOLDERS))
        assert collect_row_counts(refresh.copies.read(POLICYHOLDERS)) == expected


def test_source_failure_leaves_all_replicas_and_watermark_unchanged(spark, warehouse):
    tables = InMemoryTables(
        spark, policies=[{"policy_id": 1}], policyholders=[{"holder_id": 1}]
    )
    refresh = create_replica_refresh(warehouse, tables, POLICY_SOURCE, HOLDER_SOURCE)
    refresh.run(FIRST)
    tables.records["policies"].append({"policy_id": 2, "changed_at": FIRST})
    tables.failing.add("policyholders")
    with raises_injected_failure():
        refresh.run(SECOND)
    assert collect_sorted_values(refresh.copies.read(POLICIES), "policy_id") == [1]
    assert get_control_row(warehouse, SOURCE_COPY).last_success_run == FIRST
    assert ("COPY POLICYHOLDERS", "FAILED") in get_audit_trail(warehouse)

    tables.failing.clear()
    assert refresh.run(SECOND) == {"POLICIES": 2, "POLICYHOLDERS": 0}


def test_refresh_rejects_watermark_owned_by_fact_load(spark, warehouse):
    Process(warehouse, SOURCE_COPY).claim(WatermarkPurpose.FACT_LOAD)
    with raises_load_error("FOREIGN_MARK"):
        create_replica_refresh(warehouse, InMemoryTables(spark), POLICY_SOURCE).run(
            FIRST
        )


def create_incremental_load(
    copies: KeyedSources, **control_overrides
) -> IncrementalLoad:
    append_records(
        copies.warehouse, CONTROL, [process(DELTA_MAIN, LONG_AGO, **control_overrides)]
    )
    return IncrementalLoad(copies, copies.warehouse, POLICY_LOAD, DELTA_MAIN)


def loaded(warehouse, column: str) -> list:
    return collect_sorted_values(warehouse.read(POLICY_LOAD.facts[0].table), column)


def test_load_fails_on_stale_replicas_without_advancing_watermark(spark, warehouse):
    policies = [{"policy_id": 1, "changed_at": LONG_AGO}]
    refresh = create_replica_refresh(
        warehouse, InMemoryTables(spark, policies=policies), POLICY_SOURCE
    )
    load = create_incremental_load(refresh.copies)
    with raises_load_error("STALE_COPY"):
        load.run(FIRST)

    refresh.run(FIRST)
    policies.append({"policy_id": 2, "changed_at": FIRST + timedelta(hours=1)})
    with raises_load_error("STALE_COPY"):
        load.run(SECOND)
    assert get_control_row(warehouse, DELTA_MAIN).last_success_run == LONG_AGO
    assert ("EXTRACT POLICIES", "FAILED") in get_audit_trail(warehouse)

    refresh.run(SECOND)
    load.run(SECOND)
    assert loaded(warehouse, "policy_id") == [1, 2]


def test_backfill_rejects_replicas_older_than_run_start(spark, warehouse):
    refresh = create_replica_refresh(
        warehouse, InMemoryTables(spark, policies=[{"policy_id": 1}]), POLICY_SOURCE
    )
    load = create_incremental_load(refresh.copies, chunk_days=7)
    refresh.run(FIRST)
    with raises_load_error("STALE_COPY"):
        load.run(SECOND)


def test_fetch_rejects_replicas_older_than_staged_keys(spark, warehouse):
    tables = InMemoryTables(spark, policies=[{"policy_id": 1}])
    replicas = KeyedSources(warehouse, [POLICY_SOURCE])
    base_record = {"table_source": "POLICIES"}
    staged_records = [
        base_record | {"record_id": 1, "extracted_at": timestamp}
        for timestamp in (LONG_AGO, FIRST)
    ]
    append_records(warehouse, TYPED_STAGING[NUMBER], staged_records)
    replicas.store(tables, FIRST - MICROSECOND)
    replicas.refresh(tables, TimeWindow(FIRST, SECOND))
    with raises_load_error("STALE_COPY"):
        fetch_staged_rows(replicas, warehouse, [POLICY_SOURCE])

    replicas.refresh(tables, TimeWindow(FIRST - MICROSECOND, FIRST))
    assert fetch_staged_rows(replicas, warehouse, [POLICY_SOURCE]) == {"POLICIES": 1}


def test_replica_is_reconciled_with_source_after_missed_refresh(spark, warehouse):
    tables = InMemoryTables(spark, policies=[{"policy_id": 1}])
    refresh = create_replica_refresh(warehouse, tables, POLICY_SOURCE)
    refresh.run(LONG_AGO)
    tables.records["policies"].append({"policy_id": 2, "changed_at": at("2022-01-01")})
    create_replica_refresh(warehouse, tables, HOLDER_SOURCE).run(FIRST)
    refresh.run(SECOND)
    assert collect_sorted_values(refresh.copies.read(POLICIES), "policy_id") == [1, 2]


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_reload_request_propagates_untracked_update_through_replica(
    spark, warehouse, broadcast_threshold
):
    policies = [{"policy_id": 2 * index, "agent_id": 0} for index in range(40)]
    refresh = create_replica_refresh(
        warehouse, InMemoryTables(spark, policies=policies), POLICY_SOURCE
    )
    load = create_incremental_load(refresh.copies)
    refresh.run(FIRST)
    policies[1] |= {"agent_id": 1}
    policies[2] |= {"agent_id": 2, "changed_at": FIRST}
    del policies[3]
    # Policy 50 is unchanged and 71 does not exist, so the files covering them are not rewritten.
    append_records(warehouse, REQUESTS, [request(key) for key in (2, 4, 6, 50, 71)])

    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
    ):
        assert refresh.run(SECOND) == {"POLICIES": 9}
    assert collect_row_counts(refresh.copies.read(POLICIES)) == collect_row_counts(
        refresh.tables.read(POLICIES)
    )
    load.run(SECOND)
    assert loaded(warehouse, "agent_id") == [0, 1, 2]


def test_replica_is_used_only_for_lookups_by_its_clustering_key(spark, warehouse):
    policies = [{"policy_id": key} for key in range(40)]
    tables = InMemoryTables(spark, policies=policies, policyholders=[{"holder_id": 7}])
    reader = create_replica_refresh(warehouse, tables, POLICY_SOURCE).refreshed_reader(
        FIRST
    )
    tables.failing.add("policies")
    for source in (POLICY_SOURCE, HOLDER_SOURCE):
        keys = store(create_df(spark, {source.key: "bigint"}, [(7,)]))
        assert collect_sorted_values(fetch_rows(reader, source, keys), source.key) == [
            7
        ]
    with raises_injected_failure():
        reader.read(POLICIES).collect()
