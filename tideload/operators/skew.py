"""Detect skewed keys that have too many rows for one task and split them into blocks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideload.operators.search import SortedPoints, encode_point
from tideload.session import get_shuffle_parallelism

# Several blocks per task keep the load balanced when blocks hash to the same partition.
BLOCKS_PER_TASK = 4
MIN_BLOCKS = 32
MAX_BLOCKS = 8192
MIN_BLOCK_ROWS = 10_000
SAMPLES_PER_BLOCK = 16


@dataclass(frozen=True)
class SkewInfo:
    """Hot keys of a DataFrame: ``is_hot`` matches their rows and ``cuts`` holds the split points."""

    is_hot: Column
    position: Column
    cuts: SortedPoints

    def with_block(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a block number for each range between split points, in sort order; non-hot keys get 0."""
        return self.cuts.count_up_to(df, F.when(self.is_hot, self.position), output_col)


def detect_skew(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    row_count: int | None = None,
) -> SkewInfo | None:
    """Find keys larger than one block (a quarter of a task's rows); return None if there are none.

    Hot keys and their split points come from a bounded sample, which affects only partitioning,
    never results. Pass ``row_count`` if it is known to avoid counting the input.
    """
    row_count = df.count() if row_count is None else row_count
    if row_count <= SAMPLES_PER_BLOCK:
        return None
    num_blocks = min(
        BLOCKS_PER_TASK * get_shuffle_parallelism(df.sparkSession),
        row_count // MIN_BLOCK_ROWS,
    )
    sample_size = min(max(num_blocks, MIN_BLOCKS), MAX_BLOCKS) * SAMPLES_PER_BLOCK

    key_hash = F.xxhash64(*keys) if keys else F.lit(0)
    position = F.struct(key_hash.alias("key_hash"), *order_by)
    positions_df = df.select(position.alias("position"))
    # The sample should never reach the limit; it is a hard cap on rows collected to the driver.
    sample_rows = (
        positions_df.sample(min(1.0, sample_size / row_count), seed=0)
        .orderBy("position")
        .limit(2 * sample_size)
        .select("position.key_hash", encode_point("position"))
        .collect()
    )
    split_points = [
        split_point
        for _, key_samples in groupby(sample_rows, key=itemgetter(0))
        for split_point in list(key_samples)[SAMPLES_PER_BLOCK::SAMPLES_PER_BLOCK]
    ]
    if not split_points:
        return None

    hot_key_hashes, encoded_points = zip(*split_points)
    is_hot = key_hash.isin(sorted(set(hot_key_hashes)))
    # All fields of a decoded point are nullable; casting once here avoids a cast per comparison.
    point_type = positions_df.schema.toNullable()["position"].dataType
    return SkewInfo(
        is_hot,
        position.cast(point_type),
        SortedPoints.decode(encoded_points, point_type),
    )
