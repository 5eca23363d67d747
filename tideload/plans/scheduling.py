"""Scheduling plans that report consumer readiness and blocking dependencies."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tideload.insurance import COMPLETIONS, MART_READINESS
from tideload.operators import dependencies, readiness
from tideload.plans.workspace import read
from tideload.sources.schemas import CONTROL

READINESS_CHECK_DATE = date(2025, 9, 15)


def readiness_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each waiting process's mart build should run on ``READINESS_CHECK_DATE``."""
    return readiness.compute_readiness_for_day(
        read(spark, sf_dir, COMPLETIONS), MART_READINESS, READINESS_CHECK_DATE
    )


def readiness_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each waiting process's readiness flag and reason for every day with completions."""
    daily_readiness = readiness.compute_daily_readiness(
        read(spark, sf_dir, COMPLETIONS), MART_READINESS
    )
    return daily_readiness.withColumn("reason", readiness.reason())


def readiness_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the intervals when each mart build was ready, and whether it ran before midnight."""
    return readiness.compute_ready_intervals(
        read(spark, sf_dir, COMPLETIONS), MART_READINESS
    )


def latest_completions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest completion of each dependency, per waiting process and day."""
    return readiness.get_latest_completions(read(spark, sf_dir, COMPLETIONS))


def blocked_processes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find processes blocked by their own unfinished run or that of any transitive dependency."""
    edges = dependencies.dependency_edges(read(spark, sf_dir, COMPLETIONS))
    return dependencies.blocked_processes(edges, read(spark, sf_dir, CONTROL))


def effective_watermarks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each process's effective watermark: the earliest of its own and all upstream ones."""
    edges = dependencies.dependency_edges(read(spark, sf_dir, COMPLETIONS))
    return dependencies.effective_watermarks(edges, read(spark, sf_dir, CONTROL))
