"""Pairwise comparison within arbitrarily large buckets, using tiles of bounded size.

An oversized bucket is split into blocks, and each pair of blocks forms a tile that any task can
process. A tile's pairs exist only as a matrix within that task and are never materialised as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideload.llm.arrays import coalesce_matrices, find_run_bounds
from tideload.llm.batches import map_batches
from tideload.operators.joins import lookup_join, store
from tideload.session import get_shuffle_parallelism

BLOCK_MEMBERS = 512
OUTPUT_ROWS = 1 << 16
POSITION = ("tile_row", "tile_column")


def replicate_to_tiles(
    members: DataFrame,
    bucket_keys: Sequence[str],
    member_key: str,
    clique_expr: str = "bigint(NULL)",
) -> DataFrame:
    """Replicate each member to the tiles of its ``block``, keyed by ``POSITION`` within the bucket.

    Members with the same non-null ``clique_expr`` do not need to be compared, so the largest clique
    in an oversized bucket gets its own blocks, which are paired only with blocks outside it.
    """
    counts = members.groupBy(*bucket_keys, F.expr(clique_expr).alias("label")).count()
    cliques = F.when(F.col("label").isNotNull(), F.struct("count", "label"))
    sizes = counts.groupBy(*bucket_keys).agg(
        F.sum("count").alias("size"), F.max(cliques).alias("top")
    )
    oversized_buckets = sizes.filter(F.col("size") > BLOCK_MEMBERS).selectExpr(
        *bucket_keys,
        "top.label AS largest",
        f"ceil(zeroifnull(top.count) / {BLOCK_MEMBERS}) AS inner_blocks",
        f"ceil((size - zeroifnull(top.count)) / {BLOCK_MEMBERS}) AS outer_blocks",
    )
    replicated = (
        lookup_join(members, store(oversized_buckets), bucket_keys)
        .withColumn("inside", F.expr(f"{clique_expr} = largest"))
        .fillna({"inside": False, "inner_blocks": 0, "outer_blocks": 1})
        .filter("outer_blocks > 0")
        .selectExpr(
            *members.columns,
            f"if(inside, -1 - pmod(xxhash64({member_key}), inner_blocks), "
            f"pmod(xxhash64({member_key}), outer_blocks)) AS block",
            "explode(sequence(if(inside, 0, -inner_blocks), outer_blocks - 1)) AS other",
        )
    )
    position = F.least("block", "other"), F.greatest("block", "other")
    return replicated.withColumns(dict(zip(POSITION, position))).drop("other")


def get_tile_pairs(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks and a mask of the pairs to compare."""
    block, (row, column) = tile["block"].to_numpy(), (
        tile[name][0].as_py() for name in POSITION
    )
    left = np.flatnonzero(block == row)
    right = np.flatnonzero(block == column)
    return left, right, (left[:, None] < right) | (row != column)


def map_tiles(
    rows: DataFrame,
    bucket_keys: Sequence[str],
    compare: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    names: Sequence[str],
) -> DataFrame:
    """Apply ``compare`` to each tile with more than one row, returning the bigint columns ``names``.

    Most tiles are tiny, so they are streamed in shared batches to avoid one UDF call per tile.
    """
    keys = [*bucket_keys, *POSITION]

    def split_by_tile(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            key_values = np.stack([batch[key].to_numpy() for key in keys])
            bounds = find_run_bounds(*key_values).tolist()
            yield from (
                (key_values[:, a].tolist(), batch[a:b])
                for a, b in zip(bounds, bounds[1:])
            )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, group in groupby(split_by_tile(batches), key=itemgetter(0)):
            tile = pa.concat_batches([fragment for _, fragment in group])
            if tile.num_rows > 1:
                yield np.stack(compare(tile))

    partitioned = rows.repartition(
        get_shuffle_parallelism(rows.sparkSession), *keys
    ).sortWithinPartitions(*keys)
    schema = pa.schema({name: pa.int64() for name in names})
    return map_batches(
        partitioned,
        lambda batches: coalesce_matrices(compare_tiles(batches), OUTPUT_ROWS),
        schema,
    )
