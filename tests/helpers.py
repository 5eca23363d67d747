"""Helpers for building small test tables and inspecting Spark plans and metrics."""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideload.errors import LoadError
from tideload.sources.logs import AuditLog
from tideload.sources.schemas import CONTROL
from tideload.sources.tables import Table
from tideload.sources.warehouse import Warehouse

at = datetime.fromisoformat


def create_df(
    spark: SparkSession, columns: Mapping[str, str], rows: Sequence[Sequence]
) -> DataFrame:
    return Table("rows", columns).to_frame(
        spark, [dict(zip(columns, row)) for row in rows]
    )


def append_records(warehouse: Warehouse, table: Table, records: Sequence[dict]) -> None:
    warehouse.append(table, table.to_frame(warehouse.spark, records).coalesce(1))


def process(name: str, mark: datetime, **values) -> dict:
    defaults = {"chunk_days": 0, "process_status": "COMPLETED", "updated_by": "setup"}
    return (
        {"process_name": name, "last_success_run": mark, "updated_at": mark}
        | defaults
        | values
    )


def request(record_id: int, **values) -> dict:
    defaults = {
        "batch_name": "BATCH_1",
        "table_source": "POLICIES",
        "status": "PENDING",
        "requested_by": "setup",
        "requested_at": at("2020-01-01"),
    }
    return {"record_id": record_id} | defaults | values


def get_control_row(warehouse: Warehouse, name: str):
    return warehouse.read(CONTROL).filter(F.col("process_name") == name).first()


def get_audit_trail(warehouse: Warehouse, *columns: str) -> list[tuple]:
    audit_df = AuditLog(warehouse).read().orderBy("log_id")
    return [
        tuple(row)
        for row in audit_df.select(*columns or ("step_name", "status")).collect()
    ]


def get_query_plan(df: DataFrame) -> str:
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


class InMemoryTables:
    """In-memory source tables that tests can modify between steps or set to fail mid-job."""

    def __init__(self, spark: SparkSession, **records: list[dict]):
        self.spark = spark
        self.records = records
        self.failing: set[str] = set()

    def read(self, table: Table) -> DataFrame:
        df = table.to_frame(self.spark, self.records.get(table.name, []))
        if table.name not in self.failing:
            return df
        error_columns = (
            F.raise_error("made-up failure").cast(dtype)
            for dtype in table.columns.values()
        )
        return df.union(self.spark.range(1, numPartitions=1).select(*error_columns))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def raises_load_error(code: str):
    return pytest.raises(LoadError, match=f"^{code}")


def raises_injected_failure():
    return pytest.raises(Exception, match="made-up failure")


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle records its jobs write."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def count_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its jobs read from files."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]
