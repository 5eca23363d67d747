"""Tests for table publishing, the logs and the daily archive."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_values
from tests.helpers import InMemoryTables, at, get_audit_trail, raises_injected_failure
from tideload.errors import WriteConflict
from tideload.session import map_concurrently
from tideload.sources.archive import DayArchive
from tideload.sources.logs import AuditLog
from tideload.sources.schemas import AUDIT_LOG
from tideload.sources.tables import CatalogTables, ParquetTables, Partitioning, Table
from tideload.sources.warehouse import Warehouse

NUMBERS = Table("numbers", {"id": "bigint"})
LETTERS = Table("letters", {"letter": "string"})
BY_SIGN = Table(
    "by_sign", NUMBERS.columns, Partitioning("sign", "if(id < 0, 'minus', 'plus')")
)
EVENTS = Table("events", {"id": "bigint", "at": "timestamp_ntz"})


def get_file_mtimes(directory) -> dict[Path, int]:
    paths = Path(str(directory).removeprefix("file:")).rglob("*.parquet")
    return {path: path.stat().st_mtime_ns for path in paths}


def test_unwritten_table_is_empty_with_declared_schema(warehouse):
    assert warehouse.read(NUMBERS).dtypes == [("id", "bigint")]
    assert warehouse.read(NUMBERS).count() == 0


def test_drafts_become_visible_atomically_on_publish(spark, warehouse):
    numbers_draft = warehouse.draft_append(NUMBERS, spark.range(3))
    letters_draft = warehouse.draft_append(
        LETTERS, LETTERS.to_frame(spark, [{"letter": "a"}])
    )
    reader = Warehouse(spark, warehouse.folder.path)
    assert reader.folders() == {}

    warehouse.publish(numbers_draft, letters_draft)
    assert (reader.read(NUMBERS).count(), reader.read(LETTERS).count()) == (3, 1)


def test_reads_have_snapshot_isolation(spark, warehouse):
    warehouse.append(NUMBERS, spark.range(2))
    snapshot_df = warehouse.read(NUMBERS)
    warehouse.rewrite(NUMBERS, lambda df: df.selectExpr("id + 10 AS id"))
    assert collect_sorted_values(snapshot_df, "id") == [0, 1]
    assert collect_sorted_values(warehouse.read(NUMBERS), "id") == [10, 11]


def test_failed_write_commits_no_rows(spark, warehouse):
    source = InMemoryTables(spark, numbers=[{"id": 1}, {"id": 2}])
    source.failing.add("numbers")
    with raises_injected_failure():
        warehouse.append(NUMBERS, source.read(NUMBERS))
    assert warehouse.read(NUMBERS).count() == 0


def test_write_conflict_rejects_all_drafts_in_commit(spark, warehouse):
    stale_draft = warehouse.snapshot(NUMBERS).draft_replace(spark.range(5))
    letters_draft = warehouse.draft_append(
        LETTERS, LETTERS.to_frame(spark, [{"letter": "a"}])
    )
    Warehouse(spark, warehouse.folder.path).append(NUMBERS, spark.range(1))
    with pytest.raises(WriteConflict):
        warehouse.publish(letters_draft, stale_draft)
    assert (warehouse.read(NUMBERS).count(), warehouse.read(LETTERS).count()) == (1, 0)


def test_rewrite_retries_on_conflict_and_preserves_concurrent_writes(spark, warehouse):
    concurrent_writers = [Warehouse(spark, warehouse.folder.path)]

    def negate(df):
        if concurrent_writers:
            concurrent_writers.pop().append(NUMBERS, spark.range(2, 3))
        return df.selectExpr("-id AS id")

    warehouse.append(NUMBERS, spark.range(1, 2))
    warehouse.rewrite(NUMBERS, negate)
    assert collect_sorted_values(warehouse.read(NUMBERS), "id") == [-2, -1]


def test_attached_files_are_never_modified(spark, warehouse, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    original_mtimes = get_file_mtimes(tmp_path / "given")
    warehouse.attach(NUMBERS, str(tmp_path / "given"))
    warehouse.rewrite(NUMBERS, lambda df: df.filter("id > 0"))
    assert collect_sorted_values(warehouse.read(NUMBERS), "id") == [1, 2]
    assert get_file_mtimes(tmp_path / "given") == original_mtimes


def test_attach_requires_existing_files_and_is_idempotent(spark, warehouse, tmp_path):
    external_path = str(tmp_path / "given")
    with pytest.raises(FileNotFoundError):
        warehouse.attach(NUMBERS, external_path)
    spark.range(3).write.parquet(external_path)
    warehouse.attach(NUMBERS, external_path)
    warehouse.attach(NUMBERS, external_path)
    assert warehouse.read(NUMBERS).count() == 3


def test_partition_overwrite_preserves_other_partitions(spark, warehouse):
    warehouse.append(BY_SIGN, spark.range(-2, 2))
    plus_partition = warehouse.snapshot(BY_SIGN).partitions(["plus"])
    warehouse.publish(
        plus_partition.draft_replace(plus_partition.rows.selectExpr("id + 5 AS id"))
    )
    assert collect_sorted_values(warehouse.read(BY_SIGN), "id") == [-2, -1, 5, 6]


def test_write_directory_is_unused_after_all_its_partitions_are_replaced(
    spark, warehouse
):
    warehouse.append(BY_SIGN, spark.range(-2, 2))
    first_write_dir = warehouse.snapshot(BY_SIGN).folders[0].rpartition("/")[0]
    for sign, expected_unused in (("plus", []), ("minus", [first_write_dir])):
        partition = warehouse.snapshot(BY_SIGN).partitions([sign])
        warehouse.publish(partition.draft_replace(partition.rows))
        assert warehouse.unused() == expected_unused


def test_strict_reader_raises_on_missing_column(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "events.parquet"))
    with pytest.raises(AnalysisException):
        ParquetTables(spark, str(tmp_path), strict=True).read(EVENTS)


def test_new_reader_resolves_latest_version(spark, warehouse):
    for expected in range(1, 12):
        warehouse.publish(counters={"tickets": expected})
        assert Warehouse(spark, warehouse.folder.path).counter("tickets") == expected


def test_catalog_tables_are_read_with_declared_schema(spark):
    spark.range(2).selectExpr(
        "int(id) AS id", "1 AS more"
    ).createOrReplaceGlobalTempView("numbers")
    assert CatalogTables(spark, "global_temp").read(NUMBERS).dtypes == [
        ("id", "bigint")
    ]


def test_audit_ids_are_unique_and_ordered_across_writers(spark, warehouse):
    def record_step(step: str) -> None:
        AuditLog(Warehouse(spark, warehouse.folder.path)).record("P", step, "SUCCESS")

    bulk_entries = [
        {"process_name": "P", "step_name": "bulk", "status": "SUCCESS"}
    ] * 40
    map_concurrently(spark, record_step, ["first"] * 8)
    AuditLog(warehouse).record_all(
        AUDIT_LOG.to_frame(spark, bulk_entries).repartition(20)
    )
    record_step("last")
    ids, steps = zip(*get_audit_trail(warehouse, "log_id", "step_name"))
    assert len(set(ids)) == 49
    assert list(steps) == ["first"] * 8 + ["bulk"] * 40 + ["last"]
    assert not warehouse.folder.exists("_published")


def test_log_read_filters_by_start_date(warehouse):
    log = AuditLog(warehouse)
    yesterday = date.today() - timedelta(days=1)
    log.record("P", "step", "SUCCESS")
    assert [log.read(yesterday + timedelta(days=days)).count() for days in (0, 3)] == [
        1,
        0,
    ]


def test_rewrite_compacts_to_one_directory_per_partition(spark, warehouse):
    for bound in (1, 2):
        warehouse.append(BY_SIGN, spark.range(-bound, bound))
    warehouse.rewrite(BY_SIGN, lambda df: df)
    assert len(warehouse.snapshot(BY_SIGN).folders) == 2
    assert collect_sorted_values(warehouse.read(BY_SIGN), "id") == [-2, -1, -1, 0, 0, 1]


def test_failure_logs_truncated_message_and_adds_step_to_exception(warehouse):
    with pytest.raises(KeyError) as exc_info, AuditLog(warehouse).failures(
        "P", "MERGE FACT"
    ):
        raise KeyError("x" * 5000)
    assert exc_info.value.__notes__ == ["in step MERGE FACT of P"]
    ((status, message),) = get_audit_trail(warehouse, "status", "error_message")
    assert (status, len(message)) == ("FAILED", 4000)


def events(spark, *timestamps: datetime | None):
    return EVENTS.to_frame(
        spark, [{"id": i, "at": ts} for i, ts in enumerate(timestamps)]
    )


def test_archive_requires_existing_root_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        DayArchive(spark, str(tmp_path / "missing"), EVENTS, "at")


def test_archive_skips_days_with_existing_directory(spark, tmp_path):
    archive = DayArchive(spark, str(tmp_path), EVENTS, "at")
    (tmp_path / "03-02-2025").mkdir()
    df = events(
        spark, *map(at, ["2025-02-01", "2025-02-01 23:59", "2025-02-02", "2025-02-03"])
    )

    assert archive.add_missing_days(df.filter(F.col("id") == 0)).created == (
        "01-02-2025",
    )
    first_day_mtimes = get_file_mtimes(tmp_path / "01-02-2025")
    report = archive.add_missing_days(df)
    assert (report.created, report.skipped) == (
        ("02-02-2025",),
        ("01-02-2025", "03-02-2025"),
    )
    assert get_file_mtimes(tmp_path / "01-02-2025") == first_day_mtimes

    all_mtimes = get_file_mtimes(tmp_path)
    assert archive.add_missing_days(df).created == ()
    assert get_file_mtimes(tmp_path) == all_mtimes
    assert dict(archive.read().drop("at").collect()) == {
        0: "01-02-2025",
        2: "02-02-2025",
    }


def test_redelivery_writes_only_missing_days(spark, tmp_path):
    archive = DayArchive(spark, str(tmp_path), EVENTS, "at")
    df = events(spark, at("2025-02-01"), at("2025-02-02"), None)
    archive.add_delivery(df.filter("id = 0"), "first")
    archive.add_delivery(df, "first")
    assert collect_sorted_values(archive.read(), "folder_day") == [
        "01-02-2025",
        "02-02-2025",
        "undated",
    ]
