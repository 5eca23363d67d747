"""Joins that choose their strategy from a measured size: broadcast, or prefilter and shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructType,
)

from tideload.operators.bloom import BloomFilter, BloomFilterSpec
from tideload.operators.skew import detect_skew
from tideload.session import (
    get_max_broadcast_bytes,
    get_max_bloom_filter_bytes,
    get_shuffle_parallelism,
    make_scratch_path,
)

# In-memory size per row and per field, excluding variable-length data such as strings and arrays.
ROW_BYTES = 16
FIELD_BYTES = 8


@dataclass(frozen=True)
class SizedFrame:
    """A materialized DataFrame with metrics for estimating its in-memory size."""

    rows: DataFrame
    metrics: Mapping[str, Any]

    @property
    def count(self) -> int:
        return self.metrics["count"]

    @cached_property
    def fits_broadcast(self) -> bool:
        fields = dict(_leaf_fields(self.rows.schema))
        variable_bytes = sum(
            self.metrics[f"bytes {path}"] or 0 for path in fields if fields[path]
        )
        total_bytes = (
            self.count * (ROW_BYTES + FIELD_BYTES * len(fields)) + variable_bytes
        )
        return total_bytes <= get_max_broadcast_bytes(self.rows.sparkSession)

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it is within the broadcast limit."""
        return F.broadcast(self.rows) if self.fits_broadcast else self.rows

    @cached_property
    def bloom_filter(self) -> BloomFilter | None:
        """A lazily built Bloom filter of the rows, or None if it would exceed the size limit."""
        max_bytes = get_max_bloom_filter_bytes(self.rows.sparkSession)
        spec = BloomFilterSpec.within(self.rows.columns, self.count, max_bytes)
        return spec and BloomFilter(spec, store(spec.blocks(self.rows)).rows)

    def select(self, *columns: str | Column) -> SizedFrame:
        """Select columns, reusing the existing metrics. Any new columns must be fixed-width."""
        return SizedFrame(self.rows.select(*columns), self.metrics)


def size_metrics(rows: DataFrame) -> dict[str, Column]:
    """Return the aggregate expressions that :class:`SizedFrame` needs."""
    fields = _leaf_fields(rows.schema)
    byte_totals = {
        f"bytes {path}": F.expr(f"sum({size_sql})")
        for path, size_sql in fields
        if size_sql
    }
    return {"count": F.expr("count(*)")} | byte_totals


def measure_size(rows: DataFrame) -> SizedFrame:
    """Compute size metrics for a DataFrame read from a stored table."""
    aggregates = (metric.alias(name) for name, metric in size_metrics(rows).items())
    return SizedFrame(rows, rows.agg(*aggregates).first().asDict())


def store(rows: DataFrame, **metrics: Column) -> SizedFrame:
    """Materialize a DataFrame to shared scratch storage, collecting metrics in the same pass.

    This truncates its lineage, and the result survives executor loss.
    """
    spark = rows.sparkSession
    observation = Observation()
    path = make_scratch_path(spark, "rows")
    aggregates = (
        metric.alias(name) for name, metric in (size_metrics(rows) | metrics).items()
    )
    rows.observe(observation, *aggregates).write.parquet(path)
    return SizedFrame(spark.read.schema(rows.schema).parquet(path), observation.get)


def lookup_join(
    rows: DataFrame, lookup: SizedFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Left, inner or semi join possibly skewed ``rows`` to a ``lookup`` table with unique keys.

    A lookup too large to broadcast is shuffled. Hot keys, including null, are then salted so their
    rows stay spread over as many tasks as they came from, with the lookup row replicated to each.
    """
    skew = None if lookup.fits_broadcast else detect_skew(rows, keys)
    if skew is None:
        return rows.join(lookup.join_side, list(keys), how)
    num_salts = F.when(
        skew.is_hot, get_shuffle_parallelism(rows.sparkSession)
    ).otherwise(1)
    # Salt by partition ID because, unlike a row hash, it also spreads exact duplicates.
    salted = rows.withColumn("_salt", F.pmod(F.spark_partition_id(), num_salts))
    replicated = lookup.rows.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def prefilter_by_keys(rows: DataFrame, keys: SizedFrame) -> DataFrame:
    """Filter ``rows`` by ``keys`` without a shuffle. The result may include false positives.

    Use this before a join on those keys, so its shuffle scales with the keys, not the input size.
    """
    probe = _make_broadcast_probe(rows, keys)
    return probe("left_semi") if probe else rows


def split_by_prefilter(
    rows: DataFrame, keys: SizedFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows :func:`prefilter_by_keys` keeps and drops (None if it cannot filter)."""
    probe = _make_broadcast_probe(rows, keys)
    return (probe("left_semi"), probe("left_anti")) if probe else (rows, None)


def anti_join_keys(rows: DataFrame, keys: SizedFrame) -> DataFrame:
    """Anti join ``rows`` to ``keys``, shuffling only the rows :func:`prefilter_by_keys` keeps."""
    candidates, non_candidates = split_by_prefilter(rows, keys)
    if keys.fits_broadcast:
        return non_candidates
    unmatched = candidates.join(keys.rows, keys.rows.columns, "left_anti")
    return (
        unmatched if non_candidates is None else non_candidates.unionByName(unmatched)
    )


def _make_broadcast_probe(
    rows: DataFrame, keys: SizedFrame
) -> Callable[[str], DataFrame] | None:
    """Build a shuffle-free semi/anti join on the keys if they fit, else on their Bloom filter."""
    key_columns = keys.rows.columns
    if keys.fits_broadcast:
        return partial(rows.join, keys.join_side, key_columns)
    # Key types must match, because equal values of different types have different hashes.
    if rows.select(key_columns).dtypes == keys.rows.dtypes and keys.bloom_filter:
        return partial(keys.bloom_filter.probe, rows)
    return None


def _leaf_fields(
    schema: StructType, prefix: str = ""
) -> Iterator[tuple[str, str | None]]:
    """Yield each leaf field's path and the SQL for its size in bytes (None if fixed-width)."""
    for field in schema:
        path = f"{prefix}`{field.name}`"
        data_type = field.dataType
        if isinstance(data_type, StructType):
            yield from _leaf_fields(data_type, f"{path}.")
        elif isinstance(data_type, StringType | BinaryType):
            yield path, f"octet_length({path})"
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            yield path, f"{FIELD_BYTES}L * array_size({path})"
        elif isinstance(data_type, AtomicType):
            yield path, None
        else:
            raise TypeError(
                f"cannot measure {path}, which is {data_type.simpleString()}"
            )
