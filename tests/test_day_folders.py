"""Tests for sources partitioned by the date of their change timestamp."""

from dataclasses import replace

import pytest

from tests.comparing import collect_row_counts, collect_sorted_values
from tests.helpers import (
    at,
    get_audit_trail,
    get_control_row,
    append_records,
    get_query_plan,
    process,
    raises_load_error,
)
from tideload.functions.times import TimeWindow
from tideload.insurance import POLICIES, POLICY_FACT, POLICY_SOURCE
from tideload.jobs.incremental import IncrementalLoad, LoadModel
from tideload.jobs.key_extraction import KeyExtraction, get_key_count_staging_table
from tideload.operators.changes import changed_keys
from tideload.sources.schemas import CONTROL
from tideload.sources.tables import CatalogTables, ParquetTables

SOURCE = replace(POLICY_SOURCE, table=replace(POLICIES, day_column="changed_day"))
CHANGE_TIMES = [
    "03-28 12:00",
    "03-29 23:44",
    "03-29 23:45",
    "03-30 00:00",
    "03-30 02:30",
    "04-01 00:00",
]
NIGHTLY_WINDOW = TimeWindow.since(at("2025-03-30"), at("2025-04-01"))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    timestamps = [*(at(f"2025-{timestamp}") for timestamp in CHANGE_TIMES), None]
    records = [
        {"policy_id": key, "changed_at": timestamp}
        for key, timestamp in enumerate(timestamps)
    ]
    parquet_tables = ParquetTables(spark, str(tmp_path_factory.mktemp("days")))
    parquet_tables.write_by_day(SOURCE, POLICIES.to_frame(spark, records))
    return parquet_tables


def get_scanned_days(df) -> list[str]:
    return sorted(path.split("changed_day=2025-")[1][:5] for path in df.inputFiles())


@pytest.mark.parametrize("strict", [False, True])
def test_change_scan_prunes_partitions_outside_window(tables, strict):
    keys_df = changed_keys(replace(tables, strict=strict), SOURCE, NIGHTLY_WINDOW)
    assert get_scanned_days(keys_df) == ["03-29", "03-30"] and collect_sorted_values(
        keys_df, "record_id"
    ) == [2, 3, 4]
    partition_filters = (
        get_query_plan(keys_df).split("PartitionFilters: ")[1].splitlines()[0]
    )
    assert ">= 2025-03-29" in partition_filters and "<= 2025-03-31" in partition_filters
    assert "LessThan(changed_at,2025-04-01T00:00)" in get_query_plan(keys_df)


@pytest.mark.parametrize(
    "start, end, days",
    [
        ("2025-03-30", "2025-04-01 00:00:00.000001", ["03-30", "04-01"]),
        ("1900-01-01", "2025-03-29", ["03-28"]),
        ("2025-03-31", "2025-04-01", []),
        ("2025-03-30 12:00", "2025-03-30 11:00", []),
        ("2025-03-30", None, []),
    ],
)
def test_partition_pruning_treats_midnight_as_start_of_day(tables, start, end, days):
    assert (
        get_scanned_days(
            tables.read_days(SOURCE.table, TimeWindow(at(start), end and at(end)))
        )
        == days
    )


def test_full_read_includes_null_timestamps_and_matches_declared_schema(tables):
    df = tables.read(SOURCE.table)
    assert dict(df.dtypes) == POLICIES.columns and df.count() == len(CHANGE_TIMES) + 1


def test_catalog_table_prunes_same_partitions(spark, tables):
    spark.catalog.createTable("policies", tables.path(SOURCE.table))
    try:
        spark.catalog.recoverPartitions("policies")
        keys_df = changed_keys(CatalogTables(spark, "default"), SOURCE, NIGHTLY_WINDOW)
        assert get_scanned_days(keys_df) == [
            "03-29",
            "03-30",
        ] and collect_sorted_values(keys_df, "record_id") == [2, 3, 4]
    finally:
        spark.sql("DROP TABLE policies")


def test_nightly_load_supports_date_partitioned_source(tables, warehouse):
    append_records(warehouse, CONTROL, [process("NIGHTLY", at("2025-03-30"))])
    model = LoadModel((SOURCE,), (replace(POLICY_FACT, source=SOURCE),))
    IncrementalLoad(tables, warehouse, model, "NIGHTLY").run(NIGHTLY_WINDOW.extract_to)
    assert collect_sorted_values(warehouse.read(POLICY_FACT.table), "policy_id") == [
        2,
        3,
        4,
    ]
    with raises_load_error("FOREIGN_MARK"):
        KeyExtraction(tables, warehouse, [SOURCE], "NIGHTLY").replace_counted(
            at("2025-04-02")
        )
    assert (
        get_control_row(warehouse, "NIGHTLY").last_success_run
        == NIGHTLY_WINDOW.extract_to
    )


def test_each_extraction_overwrites_staging_and_advances_watermark(tables, warehouse):
    append_records(warehouse, CONTROL, [process("KEYS", at("2025-03-30"))])
    extraction = KeyExtraction(tables, warehouse, [SOURCE], "KEYS")
    assert extraction.replace_counted(NIGHTLY_WINDOW.extract_to) == NIGHTLY_WINDOW
    extraction.replace_counted(at("2025-04-02"))
    staged_rows = collect_row_counts(
        warehouse.read(get_key_count_staging_table(SOURCE))
    )
    assert staged_rows == {(5, 1, at("2025-04-01"), at("2025-04-02")): 1}
    assert get_audit_trail(warehouse, "rows_processed", "extract_from")[1] == (
        3,
        NIGHTLY_WINDOW.extract_from,
    )
    with raises_load_error("CLOCK_BEHIND"):
        extraction.replace_counted(at("2025-04-02"))
