"""Read-only previews of each step of the next nightly load.

Previews respect the process's load mode: a chunked run caps the extraction window, and a seeded
run extracts nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideload.insurance import (
    DELTA_MAIN,
    HOLDER_SOURCE,
    POLICIES,
    POLICY_FACT,
    POLICY_SOURCE,
    POLICYHOLDERS,
)
from tideload.jobs.process import Run, preview_next_run
from tideload.operators import changes, facts
from tideload.operators.joins import store
from tideload.operators.requests import get_requests_as_of
from tideload.plans.workspace import NOW, read
from tideload.sources.schemas import CONTROL, REQUESTS
from tideload.sources.tables import ParquetTables


def changed_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the policies that changed within the extraction window."""
    tables = ParquetTables(spark, sf_dir)
    run = _get_next_run(tables)
    changed_policies = changes.changed_rows(
        tables.read(POLICIES), POLICY_SOURCE, run.window
    )
    return changed_policies.filter(F.lit(not run.seeded))


def pending_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the pending reload requests for the policy batch."""
    return changes.pending_requests(read(spark, sf_dir, REQUESTS), POLICY_SOURCE)


def manual_refresh_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the requested policyholder keys that exist in the source, deduplicated."""
    holders = read(spark, sf_dir, POLICYHOLDERS)
    queue = read(spark, sf_dir, REQUESTS)
    return changes.requested_keys(holders, HOLDER_SOURCE, queue)


def keys_to_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct policy keys to stage: those changed or requested as of ``NOW``."""
    tables = ParquetTables(spark, sf_dir)
    run = _get_next_run(tables)
    queue = get_requests_as_of(tables.read(REQUESTS), NOW)
    keys = changes.keys_to_refresh(tables, POLICY_SOURCE, run.window, queue)
    return keys.filter(F.lit(not run.seeded))


def staged_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the merge input: the current source rows for :func:`keys_to_refresh`."""
    staged_keys = store(keys_to_refresh(spark, sf_dir).toDF(POLICY_FACT.key))
    return facts.staged_rows(ParquetTables(spark, sf_dir), POLICY_FACT, staged_keys)


def _get_next_run(tables: ParquetTables) -> Run:
    return preview_next_run(tables.read(CONTROL), DELTA_MAIN, NOW)
