"""Constraints on the library's metadata tables, to validate rows written or edited externally."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideload.operators.control import SEEDED_CHUNK
from tideload.operators.quality import (
    QualityRule,
    at_least,
    find_constraint_violations,
    max_length,
    not_null,
    one_of,
)
from tideload.sources.logs import MAX_MESSAGE_LENGTH
from tideload.sources.schemas import (
    AUDIT_LOG,
    COMPLETED,
    CONTROL,
    ERROR,
    FAILED,
    IN_PROGRESS,
    PENDING,
    REQUESTS,
    SUCCESS,
    WARNING,
)

# Maximum length of each string column, in code points.
CONTROL_LENGTHS = {"process_name": 30, "process_status": 20, "updated_by": 50}
REQUEST_LENGTHS = {
    "batch_name": 50,
    "table_source": 50,
    "status": 20,
    "requested_by": 50,
}
AUDIT_LENGTHS = {
    "process_name": 30,
    "step_name": 200,
    "status": 20,
    "error_message": MAX_MESSAGE_LENGTH,
}
STAGING_LENGTHS = {"table_source": 50, "text_id": 255}


def _max_length_rules(lengths: Mapping[str, int]) -> list[QualityRule]:
    return [
        max_length(f"{column}_length", column, limit)
        for column, limit in lengths.items()
    ]


def _not_null_rules(*columns: str) -> list[QualityRule]:
    return [not_null(f"{column}_not_null", column) for column in columns]


CONTROL_RULES = (
    *_not_null_rules(*(column for column in CONTROL.columns if column != "target_run")),
    *_max_length_rules(CONTROL_LENGTHS),
    one_of("status_list", "process_status", [COMPLETED, IN_PROGRESS, FAILED]),
    at_least("chunk_range", "chunk_days", SEEDED_CHUNK),
    QualityRule(
        "open_run_moves_mark",
        "target_run",
        lambda upper_bound: (F.col("process_status") != IN_PROGRESS)
        | (upper_bound > F.col("last_success_run")).eqNullSafe(True),
    ),
)

REQUEST_RULES = (
    *_not_null_rules(*REQUESTS.columns),
    *_max_length_rules(REQUEST_LENGTHS),
    one_of("status_list", "status", [PENDING, COMPLETED, ERROR]),
)

AUDIT_RULES = (
    *_not_null_rules("log_id", "run_timestamp", "process_name", "step_name", "status"),
    one_of("status_list", "status", [IN_PROGRESS, SUCCESS, COMPLETED, FAILED, WARNING]),
    *_max_length_rules(AUDIT_LENGTHS),
    at_least("rows_range", "rows_processed", 0),
    QualityRule("window_order", "extract_to", lambda end: end > F.col("extract_from")),
)


def bookkeeping_violations(
    control: DataFrame, queue: DataFrame, audit: DataFrame
) -> DataFrame:
    """Return one row per constraint violation in the control table, request queue and audit log."""
    checks = [
        (CONTROL, control, CONTROL_RULES, ["process_name"]),
        (REQUESTS, queue, REQUEST_RULES, ["table_source", "record_id"]),
        (AUDIT_LOG, audit, AUDIT_RULES, ["log_id"]),
    ]
    violations = (
        find_constraint_violations(df, rules, key_cols).select(
            F.lit(table.name).alias("table_name"),
            F.concat_ws(" ", *key_cols).alias("row_key"),
            "rule_name",
            "bad_value",
        )
        for table, df, rules, key_cols in checks
    )
    return reduce(DataFrame.union, violations)
