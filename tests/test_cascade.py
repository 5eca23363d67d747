"""Tests for cascading changes from child to parent tables across multiple foreign key levels."""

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
)
from tideload.functions.keys import NUMBER
from tideload.insurance import (
    ACTIVITY_SOURCE,
    FOREIGN_KEYS,
    LINKED_SOURCES,
    POLICY_SOURCE,
)
from tideload.jobs.key_extraction import KeyExtraction
from tideload.operators.cascade import ForeignKey, sort_children_first
from tideload.sources.schemas import CONTROL, TYPED_STAGING
from tideload.sources.tables import Source, Table

MARK = at("2026-04-15")
NOW = at("2026-04-16")
LONG_AGO = at("2020-01-01")


def hours_after_watermark(hours: int):
    return MARK + timedelta(hours=hours)


def records(columns: str, *rows: tuple) -> list[dict]:
    return [
        dict(zip([*columns.split(), "changed_at"], row, strict=True)) for row in rows
    ]


@pytest.fixture(autouse=True)
def registered(warehouse):
    append_records(warehouse, CONTROL, [process("KEYS", MARK)])


def test_activity_changes_cascade_to_policies_and_stop_at_missing_parents(
    spark, warehouse
):
    activities = [
        (1, "A", hours_after_watermark(1)),
        (2, "A", hours_after_watermark(5)),
        (3, "a", hours_after_watermark(9)),
        (4, "", hours_after_watermark(1)),
    ]
    claims = [
        ("A", 10, LONG_AGO),
        ("B", 10, hours_after_watermark(2)),
        ("C", 99, hours_after_watermark(3)),
        ("", 11, hours_after_watermark(1)),
    ]
    tables = InMemoryTables(
        spark,
        claim_activities=records("activity_id claim_no", *activities, (5, "B", NOW)),
        claims=records("claim_no policy_id", *claims),
        policies=records(
            "policy_id", (10, None), (11, LONG_AGO), (12, hours_after_watermark(4))
        ),
    )
    extraction = KeyExtraction(tables, warehouse, LINKED_SOURCES[::-1], "KEYS")

    tables.failing.add("policies")
    with raises_injected_failure():
        extraction.accumulate_cascading(NOW, FOREIGN_KEYS)
    assert get_control_row(warehouse, "KEYS").last_success_run == MARK
    tables.failing.clear()
    keys_by_source = extraction.accumulate_cascading(NOW, FOREIGN_KEYS)

    assert set(collect_row_counts(keys_by_source["CLAIMS"])) == {
        ("A", False, True, 2, hours_after_watermark(5)),
        ("a", False, False, 1, hours_after_watermark(9)),
        ("B", True, True, 0, hours_after_watermark(2)),
        ("C", True, True, 0, hours_after_watermark(3)),
    }
    assert set(collect_row_counts(keys_by_source["POLICIES"])) == {
        (10, False, True, 2, hours_after_watermark(5)),
        (12, True, True, 0, hours_after_watermark(4)),
        (99, False, False, 1, hours_after_watermark(3)),
    }
    staged_counts = collect_row_counts(
        warehouse.read(TYPED_STAGING[NUMBER]), "table_source", "extracted_at"
    )
    assert staged_counts == {("CLAIM_ACTIVITIES", NOW): 4, ("POLICIES", NOW): 3}
    assert get_control_row(warehouse, "KEYS").last_success_run == NOW
    assert get_audit_trail(warehouse, "step_name", "rows_processed")[-4:-1] == [
        ("EXTRACT CLAIM_ACTIVITIES", 4),
        ("EXTRACT CLAIMS", 4),
        ("EXTRACT POLICIES", 3),
    ]


def create_source(name: str, *foreign_keys: str, unique_key: bool = True) -> Source:
    columns = dict.fromkeys(("id", *foreign_keys), "bigint") | {
        "changed_at": "timestamp_ntz"
    }
    return Source(name.upper(), Table(name, columns), "id", unique_key=unique_key)


def test_child_with_multiple_parents_stages_each_parent_once(
    spark, warehouse, no_broadcast
):
    transfers = create_source("transfers", "payer", "payee", "branch", unique_key=False)
    accounts = create_source("accounts", "branch")
    branches = create_source("branches")
    foreign_keys = [
        ForeignKey(accounts, "branch", branches),
        ForeignKey(transfers, "payer", accounts),
        ForeignKey(transfers, "payee", accounts),
        ForeignKey(transfers, "branch", branches),
    ]
    transfer_rows = [
        (1, 7, 8, 30, hours_after_watermark(1)),
        (1, 7, 9, 30, hours_after_watermark(1)),
        (2, 7, 7, None, hours_after_watermark(2)),
    ]
    tables = InMemoryTables(
        spark,
        transfers=records("id payer payee branch", *transfer_rows),
        accounts=records("id branch", (7, 30, LONG_AGO), (8, 31, LONG_AGO)),
        branches=records(
            "id", (30, LONG_AGO), (31, hours_after_watermark(6)), (32, LONG_AGO)
        ),
    )
    extraction = KeyExtraction(
        tables, warehouse, [branches, transfers, accounts], "KEYS"
    )
    keys_by_source = extraction.accumulate_cascading(NOW, foreign_keys)

    assert collect_row_counts(keys_by_source["TRANSFERS"], "record_id") == {
        (1,): 1,
        (2,): 1,
    }
    child_counts = collect_row_counts(
        keys_by_source["ACCOUNTS"], "record_id", "staged_children", "in_source"
    )
    assert child_counts == {(7, 2, True): 1, (8, 1, True): 1, (9, 1, False): 1}
    expected_branches = {
        (30, False, True, 2, hours_after_watermark(2)): 1,
        (31, True, True, 1, hours_after_watermark(6)): 1,
    }
    assert collect_row_counts(keys_by_source["BRANCHES"]) == expected_branches


def test_rejects_invalid_foreign_key_definitions():
    with pytest.raises(ValueError, match="no bigint claim_no"):
        ForeignKey(ACTIVITY_SOURCE, "claim_no", POLICY_SOURCE)
    with pytest.raises(ValueError, match="outside"):
        sort_children_first(LINKED_SOURCES[:2], FOREIGN_KEYS)
    cyclic_foreign_key = ForeignKey(POLICY_SOURCE, "agent_id", ACTIVITY_SOURCE)
    with pytest.raises(ValueError, match="cycle"):
        sort_children_first(LINKED_SOURCES, [*FOREIGN_KEYS, cyclic_foreign_key])
