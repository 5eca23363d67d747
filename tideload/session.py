"""Spark session utilities: configuration, shared scratch paths and concurrent job submission."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 16


def create_local_session(
    cores: int | str = "*", settings: dict[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session. On a cluster, pass the cluster's session to the library."""
    defaults = {
        "spark.app.name": "tideload",
        "spark.master": f"local[{cores}]",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        # Reduce fixed overhead, which is a noticeable share of short local-mode jobs.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        "spark.sql.ui.explainMode": "simple",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    }
    return SparkSession.builder.config(map=defaults | (settings or {})).getOrCreate()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path nobody has used yet, inside the shared folder named by ``spark.checkpoint.dir``.

    Whatever is written there outlives any executor. Only a local session may leave the setting
    out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tideload-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tideload/{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the target number of shuffle partitions for a large table."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast size limit in bytes, or -1 if automatic broadcast joins are disabled.

    The limit applies to measured row sizes, so its default is higher than Spark's threshold,
    which has to allow for estimates based on compressed files.
    """
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return _get_conf_bytes(spark, "spark.tideload.broadcastLimit", "64m")


def get_max_bloom_filter_bytes(spark: SparkSession) -> int:
    """Return the maximum Bloom filter size in bytes. Each executor holds one copy."""
    return _get_conf_bytes(spark, "spark.tideload.filterLimit", "128m")


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so that the Spark jobs run concurrently.

    Results are returned in input order. Every call runs to completion even if another fails;
    the first exception in input order is then raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent zero-argument callables using :func:`map_concurrently`."""
    return map_concurrently(spark, lambda step: step(), steps)


def _get_conf_bytes(spark: SparkSession, key: str, default: str) -> int:
    value = spark.conf.get(key, default).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", value).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
