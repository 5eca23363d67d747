"""Tests for the append loader and its load log."""

from decimal import Decimal

import pytest

from tests.comparing import collect_row_counts, collect_sorted_values
from tests.helpers import InMemoryTables, at, raises_load_error
from tideload.insurance import APPEND_TARGETS, CUSTOMER_TARGET
from tideload.jobs.append import AppendLoader
from tideload.sources.logs import read_log
from tideload.sources.schemas import LOAD_LOG


@pytest.fixture
def loader(spark, warehouse):
    # The names are synthetic test data.
    policyholders = [{"first_name": "Jan"}, {"surname": "Nowak"}, {}]
    tables = InMemoryTables(spark, policyholders=policyholders, part=[{"p_partkey": 1}])
    return AppendLoader(tables, warehouse, APPEND_TARGETS)


def entries(log_df) -> list[tuple]:
    sorted_df = log_df.orderBy("run_id", "seq")
    return list(
        map(
            tuple, sorted_df.select("target_table", "status", "rows_affected").collect()
        )
    )


def test_full_name_keeps_separator_when_name_parts_are_null(loader, warehouse):
    loader.run("target_customers")
    assert collect_sorted_values(
        warehouse.read(CUSTOMER_TARGET.table), "full_name"
    ) == [" ", " Nowak", "Jan "]


def test_failed_target_commits_no_rows_and_does_not_block_other_targets(
    loader, warehouse
):
    loader.tables.failing.add("policyholders")
    log = loader.run()
    assert entries(log.read()) == [
        ("N/A", "INFO", None),
        ("TARGET_CUSTOMERS", "FAILURE", None),
        ("TARGET_PRODUCTS", "SUCCESS", 1),
        ("TARGET_ORDERS", "SUCCESS", 0),
        ("N/A", "INFO", None),
    ]
    assert [warehouse.read(target.table).count() for target in APPEND_TARGETS] == [
        0,
        1,
        0,
    ]
    with raises_load_error("LOAD_FAILED"):
        log.raise_failures()


def test_logs_unique_run_id_and_row_count_per_run(loader, warehouse):
    for started_at in ("2025-09-16 02:00:00.000001", "2025-09-16 02:00:00.000002"):
        loader.run("TARGET_PRODUCTS", started_at=at(started_at))
    successful_loads_df = read_log(warehouse, LOAD_LOG).filter(
        "status = 'SUCCESS' AND logged_at IS NOT NULL"
    )
    assert set(collect_row_counts(successful_loads_df, "run_id", "rows_affected")) == {
        (Decimal("20250916020000000001"), 1),
        (Decimal("20250916020000000002"), 1),
    }


def test_precondition_error_is_logged_and_raised(loader, warehouse):
    with pytest.raises(ZeroDivisionError):
        loader.run(precondition=lambda: 1 / 0)
    assert entries(read_log(warehouse, LOAD_LOG))[-1] == ("FATAL", "FAILURE", None)
    assert warehouse.folders() == {}
