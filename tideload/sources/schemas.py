"""Schemas of the library's internal tables, and the status and step names stored in them."""

from __future__ import annotations

import re

from tideload.functions.keys import DATE, NUMBER, TEXT
from tideload.sources.tables import Partitioning, Source, Table

# Statuses of processes, reload requests and log entries.
COMPLETED = "COMPLETED"
IN_PROGRESS = "IN_PROGRESS"
FAILED = "FAILED"
PENDING = "PENDING"
ERROR = "ERROR"
SUCCESS = "SUCCESS"
WARNING = "WARNING"
INFO = "INFO"
FAILURE = "FAILURE"

# Step names that a run records in the audit log.
OPEN_RUN = "OPEN RUN"
CLEAR_STAGING = "CLEAR STAGING"
RUN_BATCH = "RUN BATCH"
MERGE_FACT = "MERGE FACT"
CLOSE_RUN = "CLOSE RUN"

STAGING_PREFIX = "staging_"


def name_partition(name: str) -> str:
    """Normalize a batch or source name to its partition value. Similar names may collide."""
    return "_" + re.sub("[^A-Za-z0-9]", "", name).upper()[:50]


def _partition_by_name(partition_name: str, column: str) -> Partitioning:
    sanitized = f"regexp_replace({column}, '[^A-Za-z0-9]', '')"
    return Partitioning(
        partition_name, f"concat_ws('', '_', left(upper({sanitized}), 50))", few=True
    )


CONTROL = Table(
    "load_control",
    {
        "process_name": "string",
        "last_success_run": "timestamp_ntz",
        "target_run": "timestamp_ntz",
        "chunk_days": "int",
        "process_status": "string",
        "updated_at": "timestamp_ntz",
        "updated_by": "string",
    },
)

REQUESTS = Table(
    "reload_requests",
    {
        "batch_name": "string",
        "table_source": "string",
        "record_id": "bigint",
        "status": "string",
        "requested_by": "string",
        "requested_at": "timestamp_ntz",
    },
    _partition_by_name("batch", "batch_name"),
)

# Append-only log of accepted requests as submitted, for streaming consumers.
REQUEST_LOG = Table("request_log", REQUESTS.columns)

REJECTED_REQUESTS = Table("rejected_requests", REQUESTS.columns)

AUDIT_LOG = Table(
    "audit_log",
    {
        "log_id": "bigint",
        "run_timestamp": "timestamp_ntz",
        "process_name": "string",
        "step_name": "string",
        "rows_processed": "bigint",
        "status": "string",
        "error_message": "string",
        "extract_from": "timestamp_ntz",
        "extract_to": "timestamp_ntz",
    },
)

# Batches and merges log under their own names; the owner is the parent process that runs them.
OWNED_AUDIT_LOG = Table(AUDIT_LOG.name, {**AUDIT_LOG.columns, "owner": "string"})

LOAD_LOG = Table(
    "load_log",
    {
        "run_id": "decimal(20,0)",
        "seq": "int",
        "target_table": "string",
        "status": "string",
        "rows_affected": "bigint",
        "message": "string",
        "logged_at": "timestamp_ntz",
    },
)


def _define_tagged_staging_table(name: str, key_type: str) -> Table:
    columns = {
        "table_source": "string",
        "record_id": key_type,
        "extracted_at": "timestamp_ntz",
    }
    return Table(
        STAGING_PREFIX + name, columns, _partition_by_name("source", "table_source")
    )


SHARED_STAGING = _define_tagged_staging_table("shared", "string")

TYPED_STAGING = {
    NUMBER: _define_tagged_staging_table("typed_number", "bigint"),
    TEXT: _define_tagged_staging_table("typed_text", "string"),
    DATE: _define_tagged_staging_table("typed_date", "timestamp_ntz"),
}


def extract_step_name(*sources: Source) -> str:
    """Return the audit log step name for extracting one or more sources."""
    return f"EXTRACT {', '.join(source.name for source in sources)}"
