"""Retries of tasks that fail mid-write do not affect the loaded rows or the audited row counts."""

import pytest
from pyspark import TaskContext

from tests.comparing import assert_matches_sql
from tests.helpers import get_audit_trail
from tideload.insurance import DELTA_MAIN, POLICY_FACT, POLICY_LOAD
from tideload.plans import loads_sql
from tideload.plans.workspace import NOW, create_full_queue_load, create_workspace
from tideload.sources import layouts
from tideload.sources.schemas import CONTROL, REQUESTS


@pytest.fixture
def every_write_dies_once(monkeypatch):
    original_write = layouts.write

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    def flaky_write(table, df, path):
        return original_write(table, df.mapInArrow(fail_first_attempt, df.schema), path)

    monkeypatch.setattr(layouts, "write", flaky_write)


@pytest.mark.usefixtures("every_write_dies_once")
def test_load_is_correct_when_every_write_task_is_retried(spark, data_dir):
    source_dir = str(data_dir / "sf0.01")
    tables, warehouse = create_workspace(
        spark, source_dir, CONTROL, REQUESTS, POLICY_FACT.table
    )
    create_full_queue_load(tables, warehouse, POLICY_LOAD, DELTA_MAIN).run(NOW)

    assert_matches_sql(
        warehouse.read(POLICY_FACT.table), loads_sql.INCREMENTAL_LOAD, source_dir
    )
    upserted_filter = f"greatest(inserted_at, updated_at) = TIMESTAMP_NTZ '{NOW}'"
    loaded_count = warehouse.read(POLICY_FACT.table).filter(upserted_filter).count()
    audited_counts = [
        count for (count,) in get_audit_trail(warehouse, "rows_processed")
    ]
    assert audited_counts == [0, 0, 0, loaded_count, loaded_count, 0, loaded_count, 0]
