"""Tests for key extraction into shared and typed staging: watermarks and failure handling."""

from datetime import timedelta

import pytest

from tests.comparing import collect_row_counts
from tests.helpers import (
    InMemoryTables,
    at,
    get_audit_trail,
    get_control_row,
    append_records,
    raises_injected_failure,
    process,
    raises_load_error,
)
from tideload.insurance import KEY_SOURCES
from tideload.jobs.key_extraction import KeyExtraction
from tideload.sources.schemas import CONTROL, SHARED_STAGING, TYPED_STAGING

MARK = at("2026-04-15 22:00")
NOW = at("2026-04-16 01:00")
LATER = NOW + timedelta(hours=6)


@pytest.fixture
def tables(spark):
    return InMemoryTables(
        spark,
        policies=[{"policy_id": 1, "changed_at": MARK}],
        claims=[
            {"claim_no": "C1", "changed_at": MARK},
            {"claim_no": "", "changed_at": MARK},
        ],
        policyholders=[{"enrolled_at": at("2000-01-01 00:00:00.5"), "changed_at": MARK}]
        * 2,
    )


@pytest.fixture
def extraction(tables, warehouse):
    append_records(warehouse, CONTROL, [process("KEYS", MARK)])
    return KeyExtraction(tables, warehouse, KEY_SOURCES, "KEYS")


def test_initial_run_creates_watermark_and_next_run_overwrites_staging(
    extraction, warehouse
):
    existing_control_row = get_control_row(warehouse, "KEYS")
    new_extraction = KeyExtraction(extraction.tables, warehouse, KEY_SOURCES, "FIRST")
    new_extraction.replace_shared(NOW)
    assert collect_row_counts(warehouse.read(SHARED_STAGING), "record_id") == {
        ("1",): 1,
        ("C1",): 1,
        ("2000-01-01 00:00:00",): 2,
    }
    assert tuple(get_control_row(warehouse, "FIRST"))[1:] == (
        NOW,
        None,
        0,
        "COMPLETED",
        NOW,
        "loader",
    )
    assert get_control_row(warehouse, "KEYS") == existing_control_row

    new_extraction.replace_shared(LATER)
    assert warehouse.read(SHARED_STAGING).count() == 0
    assert collect_row_counts(warehouse.read(CONTROL), "last_success_run") == {
        (MARK,): 1,
        (LATER,): 1,
    }


def test_partitions_of_unchanged_sources_are_not_rewritten(
    extraction, tables, warehouse
):
    extraction.accumulate_shared(NOW)
    before = set(warehouse.snapshot(SHARED_STAGING).folders)
    tables.records["claims"].append({"claim_no": "C2", "changed_at": NOW})
    extraction.accumulate_shared(LATER)
    after = set(warehouse.snapshot(SHARED_STAGING).folders)
    assert [folder.rpartition("=")[2] for folder in before ^ after] == ["_CLAIMS"] * 2
    assert collect_row_counts(warehouse.read(SHARED_STAGING), "extracted_at") == {
        (NOW,): 3,
        (LATER,): 1,
    }

    extraction.accumulate_shared(LATER + timedelta(hours=1))
    assert set(warehouse.snapshot(SHARED_STAGING).folders) == after


@pytest.mark.parametrize("method", ["accumulate_typed", "accumulate_typed_by_source"])
def test_typed_staging_requires_watermark(tables, warehouse, method):
    with raises_load_error("MISSING_WATERMARK"):
        getattr(KeyExtraction(tables, warehouse, KEY_SOURCES, "KEYS"), method)(NOW)
    assert warehouse.folders() == {}


@pytest.mark.parametrize(
    "method", ["replace_shared", "accumulate_shared", "accumulate_typed"]
)
def test_staging_and_watermark_commit_atomically(extraction, tables, warehouse, method):
    before = warehouse.folders()
    tables.failing.add("policyholders")
    with raises_injected_failure() as exc_info:
        getattr(extraction, method)(NOW)
    assert "POLICYHOLDERS" in exc_info.value.__notes__[0]
    assert warehouse.folders() == before

    tables.failing.clear()
    getattr(extraction, method)(NOW)
    assert get_control_row(warehouse, "KEYS").last_success_run == NOW


def test_sources_committed_before_failure_remain_staged(extraction, tables, warehouse):
    def get_extraction_times() -> list:
        staging_dfs = map(warehouse.read, TYPED_STAGING.values())
        return [[row.extracted_at for row in df.collect()] for df in staging_dfs]

    tables.failing.add("policyholders")
    with raises_injected_failure():
        extraction.accumulate_typed_by_source(NOW)
    assert (
        get_extraction_times(),
        get_control_row(warehouse, "KEYS").last_success_run,
    ) == ([[NOW], [NOW], []], MARK)
    assert get_audit_trail(warehouse) == [
        ("OPEN RUN", "IN_PROGRESS"),
        ("EXTRACT POLICIES", "SUCCESS"),
        ("EXTRACT CLAIMS", "SUCCESS"),
        ("EXTRACT POLICYHOLDERS", "FAILED"),
    ]

    tables.failing.clear()
    extraction.accumulate_typed_by_source(LATER)
    assert (
        get_extraction_times(),
        get_control_row(warehouse, "KEYS").last_success_run,
    ) == ([[LATER]] * 3, LATER)
    assert get_audit_trail(warehouse)[-1] == ("CLOSE RUN", "COMPLETED")
