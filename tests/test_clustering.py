"""Tests for tables clustered by key range: file pruning in merges and fetches, and file counts."""

import random
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.comparing import (
    assert_matches_sql,
    collect_row_counts,
    collect_sorted_values,
)
from tests.helpers import InMemoryTables, at, configured, append_records
from tests.odd_tables import CLAIM_NUMBERS, IDS, MONEY_AMOUNTS, TIMESTAMPS
from tideload.functions.keys import get_key_kind
from tideload.functions.times import TimeWindow
from tideload.insurance import (
    CLAIM_SOURCE,
    DELTA_MAIN,
    ENROLMENT_SOURCE,
    KEY_SOURCES,
    POLICIES,
    POLICY_FACT,
    POLICY_LOAD,
    POLICY_SOURCE,
)
from tideload.jobs.facts import merge_rows
from tideload.jobs.fetch import KeyedSources, fetch_staged_rows, fetched_rows
from tideload.operators.facts import fetch_rows
from tideload.operators.joins import store
from tideload.plans import loads_sql
from tideload.plans.workspace import NOW, create_full_queue_load, create_workspace
from tideload.sources.schemas import CONTROL, REQUESTS, TYPED_STAGING
from tideload.sources.tables import Clustering, Table

ROWS_PER_FILE = 100
TABLE = replace(
    POLICY_FACT.table, clustering=Clustering("policy_id", max_rows=2 * ROWS_PER_FILE)
)
FACT = replace(POLICY_FACT, table=TABLE)
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
EDGE_CASE_KEYS = {
    "bigint": IDS,
    "string": [*CLAIM_NUMBERS, "～", "🚗"],
    "timestamp_ntz": TIMESTAMPS,
    "decimal(18,2)": MONEY_AMOUNTS,
}


@pytest.fixture
def merge(spark, warehouse):
    def merge_policies(keys, premium: int = 1):
        records = [{"policy_id": key, "premium": Decimal(premium)} for key in keys]
        return merge_rows(
            warehouse, FACT, POLICIES.to_frame(spark, records).coalesce(1), NOW
        )

    return merge_policies


def get_file_stats(warehouse, table: Table = TABLE) -> dict[str, tuple]:
    """Return the min key, max key and row count of each file, computed by scanning the data."""
    key = table.clustering.key
    by_file = warehouse.read(table).groupBy(F.input_file_name())
    return {
        row[0]: row[1:]
        for row in by_file.agg(F.min(key), F.max(key), F.count("*")).collect()
    }


def assert_disjoint_key_ranges(file_stats: dict[str, tuple]) -> None:
    assert all(
        previous[1] < current[0]
        for previous, current in pairwise(sorted(file_stats.values()))
    )


def test_merge_rewrites_only_files_with_matched_keys(warehouse, merge):
    merge(range(1000))
    before = get_file_stats(warehouse)
    assert sorted(before.values()) == [
        (min_key, min_key + 99, 100) for min_key in range(0, 1000, 100)
    ]

    report = merge([0, 399, 400, 950], premium=10)
    after = get_file_stats(warehouse)
    assert (report.updated, report.inserted, report.gains) == (4, 0, {"premium": 36})
    assert sorted(before[file][0] for file in before.keys() - after) == [
        0,
        300,
        400,
        900,
    ]
    assert report.written == 400 and sorted(after.values()) == sorted(before.values())
    assert collect_sorted_values(
        warehouse.read(TABLE).filter("premium = 10"), "policy_id"
    ) == [0, 399, 400, 950]


def test_merge_into_single_large_file_does_not_split_it(spark, warehouse, merge):
    merge(range(300))
    with configured(spark, {"spark.sql.maxSinglePartitionBytes": "1"} | NO_COALESCING):
        merge([150])
    assert sorted(get_file_stats(warehouse).values()) == [
        (min_key, min_key + 99, 100) for min_key in (0, 100, 200)
    ]


def test_inserts_create_new_files_and_compact_adjacent_small_files(warehouse, merge):
    merge([*range(100), *range(1000, 1100)])
    before = get_file_stats(warehouse)
    assert merge([-5, 500, 2000]).written == 3
    assert merge([501, 2001]).written == 4
    after = get_file_stats(warehouse)
    added = sorted(after[file] for file in after.keys() - before)
    assert before.keys() < after.keys() and added == [
        (-5, -5, 1),
        (500, 501, 2),
        (2000, 2001, 2),
    ]


def test_small_initial_load_does_not_limit_later_parallelism(warehouse, merge):
    merge(range(10))
    assert merge(range(5, 800)).updated == 5 and len(get_file_stats(warehouse)) == 8
    merge(range(800, 3200))
    file_stats = get_file_stats(warehouse)
    assert len(file_stats) == 32 and collect_sorted_values(
        warehouse.read(TABLE), "policy_id"
    ) == list(range(3200))
    assert_disjoint_key_ranges(file_stats)


def test_file_count_grows_once_files_reach_max_rows():
    clustering = Clustering("key")
    row_counts = (100, 10**7, 10**9, 10**12)
    assert [
        num_rows // clustering.file_rows(num_rows, 64) for num_rows in row_counts
    ] == [0, 64, 238, 238_418]


def test_file_and_folder_counts_stay_bounded_over_thirty_merges(warehouse, merge):
    rng = random.Random(3)
    expected = dict.fromkeys(range(0, 6000, 3), 1)
    merge(expected)
    for run_number in range(2, 32):
        keys = {
            *rng.sample(range(6000), 3),
            *range(max(expected) + 1, max(expected) + 11),
        }
        assert merge(keys, run_number).written < 6 * ROWS_PER_FILE
        expected |= dict.fromkeys(keys, run_number)

    file_stats = get_file_stats(warehouse)
    assert_disjoint_key_ranges(file_stats)
    assert len(warehouse.snapshot(TABLE).folders) == 1
    assert len(file_stats) <= 1.25 * len(expected) / ROWS_PER_FILE
    assert collect_row_counts(warehouse.read(TABLE), "policy_id", "premium") == Counter(
        expected.items()
    )
    active_folders = {file.split("/")[-2] for file in file_stats}
    unused_folders = {folder.split("/")[-1] for folder in warehouse.unused()}
    assert len(unused_folders) >= 30 and not unused_folders & active_folders


def test_appended_rows_are_visible_immediately_and_clustered_by_next_merge(
    spark, warehouse, merge
):
    merge(range(0, 1000, 2))
    append_records(warehouse, TABLE, [{"policy_id": 1}, {"policy_id": 777}])
    pruned_df = warehouse.snapshot(TABLE).rows_near(
        spark.sql("SELECT 777L AS policy_id")
    )
    assert pruned_df.count() == ROWS_PER_FILE + 2
    assert merge([777], premium=5).updated == 1
    assert_disjoint_key_ranges(get_file_stats(warehouse))
    warehouse.rewrite(TABLE, lambda df: df.filter("policy_id > 700"))
    assert sum(num_rows for *_, num_rows in get_file_stats(warehouse).values()) == 150


def test_merge_with_duplicate_keys_fails_and_leaves_table_unchanged(warehouse, merge):
    merge(range(300))
    before = warehouse.folders()
    with pytest.raises(Exception, match="DUPLICATE_KEY"):
        merge([5, 250, 5])
    assert warehouse.folders() == before


@pytest.mark.parametrize("kind, values", EDGE_CASE_KEYS.items(), ids=EDGE_CASE_KEYS)
def test_hot_key_spans_multiple_files_and_lookups_find_all_rows(
    spark, warehouse, kind, values
):
    table = Table(
        "keyed", {"key": kind, "n": "int"}, clustering=Clustering("key", ("n",), 40)
    )
    keys = [*values, *[None] * 50, *[values[3]] * 100]
    df = table.to_frame(spark, [{"key": key, "n": n} for n, key in enumerate(keys)])
    warehouse.publish(warehouse.snapshot(table).draft_replace(df))
    snapshot = warehouse.snapshot(table)
    assert (
        max(num_rows for *_, num_rows in get_file_stats(warehouse, table).values())
        <= 40
    )

    for key in (None, values[3], values[-1], min(values)):
        pruned_df = snapshot.rows_near(
            table.to_frame(spark, [{"key": key}]).select("key")
        )
        key_counts = collect_row_counts(pruned_df, "key")
        assert key_counts[key,] == keys.count(key) >= key_counts.total() - 2 * 40


@pytest.fixture
def copies(spark, data_dir):
    tables, warehouse = create_workspace(
        spark, str(data_dir / "sf0.01"), CONTROL, REQUESTS, TABLE
    )
    replicas = KeyedSources(warehouse, [POLICY_SOURCE], max_file_rows=600)
    replicas.store(tables, NOW)
    return tables, replicas


def test_fetch_prunes_files_by_key_range(copies):
    tables, replicas = copies
    all_keys = collect_sorted_values(tables.read(POLICIES), "policy_id")
    replica_df = replicas.read(POLICIES)
    assert len(replica_df.inputFiles()) >= 18
    for lookup_keys in (all_keys[:5], all_keys[::2000], []):
        expected_df = tables.read(POLICIES).filter(F.col("policy_id").isin(lookup_keys))
        fetched_df = fetch_rows(
            replicas, POLICY_SOURCE, store(expected_df.select("policy_id"))
        )
        matching_files_df = replica_df.filter(
            F.col("policy_id").isin(lookup_keys)
        ).select(F.input_file_name())
        scanned_files = set(fetched_df.inputFiles()) & set(replica_df.inputFiles())
        assert len(scanned_files) == len(
            collect_row_counts(matching_files_df)
        ) and collect_row_counts(fetched_df) == collect_row_counts(expected_df)


def test_load_from_replicas_produces_same_fact(copies):
    tables, replicas = copies
    create_full_queue_load(replicas, replicas.warehouse, POLICY_LOAD, DELTA_MAIN).run(
        NOW
    )
    assert_matches_sql(
        replicas.warehouse.read(TABLE), loads_sql.INCREMENTAL_LOAD, tables.folder
    )


def test_refresh_rewrites_only_files_with_changed_rows(spark, warehouse):
    policies = [{"policy_id": key, "changed_at": at("2020-01-01")} for key in range(40)]
    tables = InMemoryTables(spark, policies=policies)
    replicas = KeyedSources(warehouse, [POLICY_SOURCE], max_file_rows=20)
    replicas.store(tables, NOW)
    before = set(replicas.read(POLICIES).inputFiles())
    policies[15] |= {"agent_id": 9, "changed_at": NOW}
    replicas.refresh(tables, TimeWindow(NOW, NOW + timedelta(days=1)))
    assert collect_row_counts(replicas.read(POLICIES)) == collect_row_counts(
        tables.read(POLICIES)
    )
    assert (len(before), len(before - set(replicas.read(POLICIES).inputFiles()))) == (
        4,
        1,
    )
    with pytest.raises(ValueError, match="POLICYHOLDERS"):
        KeyedSources(warehouse, KEY_SOURCES).refresh(tables, TimeWindow(NOW, NOW))


def test_fetch_writes_full_rows_and_preserves_staging(spark, warehouse):
    claims = [{"claim_no": key, "description": "hail"} for key in ("A", "a", "")]
    holders = [{"enrolled_at": NOW}, {"enrolled_at": NOW}, {"enrolled_at": None}]
    tables = InMemoryTables(spark, claims=claims, policyholders=holders)
    for source, keys in (
        (CLAIM_SOURCE, ["A", "A", "", "B"]),
        (ENROLMENT_SOURCE, [NOW, None]),
    ):
        staged_records = [
            {"table_source": source.name, "record_id": key} for key in keys
        ]
        append_records(
            warehouse, TYPED_STAGING[get_key_kind(source.key_type)], staged_records
        )
    staging_folders = warehouse.folders()

    counts = fetch_staged_rows(tables, warehouse, KEY_SOURCES)
    assert counts == {"POLICIES": 0, "CLAIMS": 1, "POLICYHOLDERS": 2}
    assert collect_sorted_values(
        warehouse.read(fetched_rows(CLAIM_SOURCE)), "description"
    ) == ["hail"]
    assert collect_sorted_values(
        warehouse.read(fetched_rows(ENROLMENT_SOURCE)), "enrolled_at"
    ) == [NOW, NOW]
    assert staging_folders.items() <= warehouse.folders().items()
