"""Find near-duplicate vectors with hyperplane LSH (Charikar, 2002) and exact cosine similarity."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideload.llm.arrays import compute_hamming_distances
from tideload.llm.batches import Columns, map_slices, to_lists, to_matrix
from tideload.llm.components import (
    LINK_SUMMARY_COLUMNS,
    deduplicate_by_digest,
    summarise_cliques,
    summarise_links,
    with_components,
)
from tideload.llm.rows import select_rows_with_id, deduplicate_by_id
from tideload.llm.tiles import POSITION, get_tile_pairs, replicate_to_tiles, map_tiles
from tideload.operators.joins import SizedFrame, lookup_join, store

BUCKET_VECTORS = 256
CROWDED_FROM = 2 * BUCKET_VECTORS
MIN_BITS = 8
MAX_BITS = 62
MAX_TABLES = 1024
SAMPLE_VECTORS = 1024
SKETCH_BITS = 256
MAX_SKETCH_BITS = 2048
SKETCH_DEVIATIONS = 5
# Safety margin so that rounding errors cannot add a vector to a clique.
COSINE_MARGIN = 1e-9

BUCKET = ("dimension", "hash_table", "code")
SEAT = (*BUCKET, *POSITION, "block", "id")
HASHED = pa.schema(
    {
        "id": pa.int64(),
        "digest": pa.binary(),
        "dimension": pa.int64(),
        "sketch": pa.list_(pa.int64()),
        "codes": pa.list_(pa.int64()),
    }
)


def near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.995,
    id_column: str = "vec_id",
    vector: str = "embedding",
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate vectors, returning ``n_links``, ``component_id`` and ``kept`` per id.

    ``component_id`` is the minimum id in the connected component, and ``kept`` flags that row.

    Two vectors are linked if they share a bucket in any hash table and their double-precision
    cosine similarity is at least ``threshold``. A pair exactly at the threshold is found with
    probability ``recall`` at any table size. More similar pairs are found with higher probability,
    and identical vectors are always found. Only short sketches are shuffled for each hash table; a
    full vector is sent only to buckets that contain a similar sketch. A dense cluster of any size
    costs one cosine computation per member, plus one against each nearby non-member.

    Embeddings with a common direction are skewed into a few buckets. This is detected from the
    sketches of a sample of at most twice ``SAMPLE_VECTORS``, and the index then uses longer codes,
    more tables and wider sketches. Every vector is indexed, and ``recall`` holds for any sample.

    A vector that is null, empty or zero, or has a null or non-finite element, has no links. Vectors
    of different dimensions are never linked. High-dimensional vectors are not truncated; a task
    holds from 3 kB of hyperplanes per dimension up to 500 kB at ``MAX_TABLES``. Ids must be
    integers. Rows are deduplicated by id, and rows with a null id are dropped. Other columns are
    ignored. Empty input produces empty output.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    rows = deduplicate_by_id(
        select_rows_with_id(vectors, id_column, vector=F.col(vector)), "id"
    )
    index = fit_index(rows, threshold, recall, seed)
    hashed = store(map_slices(rows, "vector", index.hash, HASHED)).rows
    deduplicated = deduplicate_by_digest(hashed)
    cliques = _find_cliques(deduplicated.rows, rows, threshold)
    members = deduplicated.rows.join(
        cliques.select("id", "clique").join_side, "id", "left"
    )

    tiles = replicate_to_tiles(
        _explode_buckets(members, "sketch", "clique"), BUCKET, "id", "clique"
    )
    candidates = map_tiles(tiles, BUCKET, index.shortlist, SEAT)
    candidate_vectors = candidates.join(
        members.select("id", "copies", "clique"), "id"
    ).join(rows, "id")
    links = map_tiles(candidate_vectors, BUCKET, index.verify, LINK_SUMMARY_COLUMNS)
    links = store(links.union(summarise_cliques(cliques.rows)))
    return with_components(hashed.select("id", "digest"), deduplicated, links).select(
        F.col("id").alias(id_column),
        "n_links",
        "component_id",
        F.expr("id = component_id").alias("kept"),
    )


def fit_index(
    rows: DataFrame, threshold: float, recall: float, seed: int
) -> HyperplaneLshIndex:
    """Fit an LSH index to (``id``, ``vector``) rows using the row count and a bounded sample."""
    row_count = rows.count()
    index = HyperplaneLshIndex.sized(row_count, threshold, recall, seed)
    sample = rows.filter(f"pmod(xxhash64(id), {row_count // SAMPLE_VECTORS + 1}) = 0")
    sketches = map_slices(sample, "vector", index.hash, HASHED).drop("codes")
    return index.fitted(
        sketches.orderBy("id").limit(2 * SAMPLE_VECTORS).toArrow(), row_count, recall
    )


@dataclass(frozen=True)
class HyperplaneLshIndex:
    """LSH index in which each table hashes a vector by the signs of ``bits`` random projections."""

    threshold: float
    bits: int
    tables: int
    seed: int
    sketch_bits: int = SKETCH_BITS

    @classmethod
    def sized(
        cls, num_vectors: int, threshold: float, recall: float, seed: int
    ) -> HyperplaneLshIndex:
        """Create an index that meets ``recall`` with small buckets, assuming uniform vectors."""
        bits = max(MIN_BITS, (num_vectors // BUCKET_VECTORS).bit_length())
        return cls(threshold, bits, _tables_needed(threshold, bits, recall), seed)

    def fitted(
        self, sample: pa.Table, num_vectors: int, recall: float
    ) -> HyperplaneLshIndex:
        """Return a copy with the extra bits that minimise cost, estimated from a ``HASHED`` sample.

        In each table, a vector costs one shuffled row, plus about the same in comparisons and tile
        replication for every ``BUCKET_VECTORS`` dissimilar vectors in its bucket. No bits are added
        that would need more than ``MAX_TABLES``; buckets that stay oversized are compared in tiles.
        """
        distances = np.arange(SKETCH_BITS + 1)
        false_positives = _hamming_distance_histogram(sample) * (
            num_vectors / max(sample.num_rows, 1) ** 2
        )
        false_positives[
            distances <= SKETCH_BITS * _bit_flip_probability(self.threshold)
        ] = 0
        median = (
            np.searchsorted(false_positives.cumsum(), false_positives.sum() / 2)
            / SKETCH_BITS
        )
        base_index = replace(
            self, sketch_bits=_choose_sketch_bits(self.threshold, median or 0.5)
        )
        costs = {}
        for bits in range(1, MAX_BITS + 1):
            # Probability that two vectors still collide after one more sketch hyperplane.
            false_positives *= np.maximum(1 - distances / (SKETCH_BITS + 1 - bits), 0)
            if bits < self.bits:
                continue
            num_tables = _tables_needed(self.threshold, bits, recall)
            if num_tables <= MAX_TABLES:
                table_cost = 1 + false_positives.sum() / BUCKET_VECTORS
                costs[replace(base_index, bits=bits, tables=num_tables)] = (
                    num_tables * table_cost
                )
        return min(costs, key=costs.get, default=base_index)

    def hash(self, batch: pa.RecordBatch) -> Columns:
        """Compute the ``HASHED`` columns for each vector. Invalid vectors get a null digest."""
        lengths = pc.list_value_length(batch["vector"]).fill_null(0).to_numpy()
        digests = np.full(len(lengths), None)
        signs = np.zeros((len(lengths), self.sketch_bits), bool)
        codes = np.zeros((len(lengths), self.tables), np.int64)
        for dimension in np.unique(lengths[lengths > 0]):
            indices = np.flatnonzero(lengths == dimension)
            matrix = to_matrix(batch["vector"].take(indices)).astype(np.float64)
            is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
            indices, matrix = indices[is_valid], _rescale_rows(matrix[is_valid])
            signs[indices] = (
                matrix @ _hyperplanes(self, matrix.shape[1])[:, : self.sketch_bits] > 0
            )
            codes[indices] = np.column_stack(list(self._codes(matrix)))
            digests[indices] = np.array(
                [xxhash.xxh3_128_digest(row) for row in matrix], object
            )
        sketches = np.packbits(signs, axis=1).view(np.int64)
        return batch["id"], digests, lengths, to_lists(sketches), to_lists(codes)

    def shortlist(self, tile: pa.RecordBatch) -> list[np.ndarray]:
        """Return the ``SEAT`` columns of candidate rows, selected by sketch Hamming distance."""
        _, max_distance = _hamming_distance_bounds(
            self.sketch_bits, _bit_flip_probability(self.threshold)
        )
        sketches, (left, right, pair_mask) = to_matrix(
            tile["sketch"]
        ), _non_clique_pairs(tile)
        is_close = pair_mask & (
            compute_hamming_distances(sketches[left], sketches[right]) <= max_distance
        )
        candidates = np.union1d(left[is_close.any(axis=1)], right[is_close.any(axis=0)])
        return [tile[name].to_numpy()[candidates] for name in SEAT]

    def verify(self, tile: pa.RecordBatch) -> list[np.ndarray]:
        """Verify a tile's candidate pairs by exact cosine similarity and summarise the links.

        Each pair is counted only in the first hash table where it collides.
        """
        matrix = _rescale_rows(to_matrix(tile["vector"]).astype(np.float64))
        norms, (left, right, pair_mask) = np.linalg.norm(
            matrix, axis=1
        ), _non_clique_pairs(tile)
        cosines = matrix[left] @ matrix[right].T / (norms[left, None] * norms[right])
        rows, columns = np.nonzero(pair_mask & (cosines >= self.threshold))
        if not len(rows):
            return [rows] * len(LINK_SUMMARY_COLUMNS)
        left, right = self._met_first(
            matrix, left[rows], right[columns], tile["hash_table"][0]
        )
        return summarise_links(
            tile["id"].to_numpy(), tile["copies"].to_numpy(), left, right
        )

    def _met_first(
        self, matrix: np.ndarray, left: np.ndarray, right: np.ndarray, table: pa.Scalar
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs that do not collide in any hash table before ``table``.

        Hash codes are recomputed, because shuffling every code to every table would be quadratic
        in the number of tables.
        """
        is_linked = np.zeros(len(matrix), bool)
        codes = np.zeros(len(matrix), np.int64)
        is_linked[left] = is_linked[right] = True
        for earlier_codes in islice(self._codes(matrix[is_linked]), table.as_py()):
            codes[is_linked] = earlier_codes
            no_collision = codes[left] != codes[right]
            left = left[no_collision]
            right = right[no_collision]
            if not len(left):
                break
        return left, right

    def _codes(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the rows' hash codes for each table."""
        planes = _hyperplanes(self, matrix.shape[1])
        weights = 1 << np.arange(self.bits)
        for start in range(self.sketch_bits, planes.shape[1], self.bits):
            yield (matrix @ planes[:, start : start + self.bits] > 0) @ weights


def _bit_flip_probability(cosine: float) -> float:
    """Return the probability that a random hyperplane separates two vectors with this cosine."""
    return math.acos(cosine) / math.pi


def _hamming_distance_bounds(bits: int, flip_prob: float) -> tuple[float, float]:
    """Return high-confidence bounds on sketch Hamming distance, given the per-bit ``flip_prob``."""
    margin = SKETCH_DEVIATIONS * max(math.sqrt(bits * flip_prob * (1 - flip_prob)), 1)
    return bits * flip_prob - margin, bits * flip_prob + margin


def _choose_sketch_bits(threshold: float, non_match_flip_prob: float) -> int:
    """Choose a sketch width that separates matches from non-matches, up to ``MAX_SKETCH_BITS``."""
    bits = SKETCH_BITS
    while bits < MAX_SKETCH_BITS:
        if max(_hamming_distance_bounds(bits, _bit_flip_probability(threshold))) < min(
            _hamming_distance_bounds(bits, non_match_flip_prob)
        ):
            break
        bits *= 2
    return bits


def _tables_needed(threshold: float, bits: int, recall: float) -> int:
    return math.ceil(
        math.log1p(-recall)
        / math.log1p(-((1 - _bit_flip_probability(threshold)) ** bits))
    )


@lru_cache(maxsize=1)
def _hyperplanes(index: HyperplaneLshIndex, dimension: int) -> np.ndarray:
    """Generate hyperplane normals as columns: first for the sketch, then for each table."""
    rng = np.random.default_rng([index.seed, dimension])
    return rng.standard_normal(
        (dimension, index.sketch_bits + index.tables * index.bits)
    )


def _hamming_distance_histogram(hashed: pa.Table) -> np.ndarray:
    """Count ordered pairs of valid, same-dimension vectors by sketch Hamming distance."""
    valid_rows = hashed.filter(pc.is_valid(hashed["digest"]))
    sketches = (
        pc.list_flatten(valid_rows["sketch"]).to_numpy().reshape(-1, SKETCH_BITS // 64)
    )
    dimensions = valid_rows["dimension"].to_numpy()
    distances = compute_hamming_distances(sketches, sketches)[
        dimensions[:, None] == dimensions
    ]
    return np.bincount(distances, minlength=SKETCH_BITS + 1)


def _explode_buckets(vectors: DataFrame, *columns: str) -> DataFrame:
    """Explode hashed vectors into one row per vector and ``BUCKET``."""
    codes = F.posexplode("codes").alias("hash_table", "code")
    return vectors.select("id", *columns, "dimension", codes)


def _find_cliques(
    deduplicated: DataFrame, vectors: DataFrame, threshold: float
) -> SizedFrame:
    """Find vectors in oversized buckets that are within half the threshold angle of a pivot.

    A vector's pivot is the most frequent minimum id across its oversized buckets, and is used as
    the ``clique`` id. By the triangle inequality, any two members of a clique are linked.
    """
    entries = _explode_buckets(deduplicated, "copies")
    buckets = entries.groupBy(*BUCKET).agg(
        F.min("id").alias("first"), F.count("*").alias("size")
    )
    skewed_entries = lookup_join(
        entries, store(buckets.filter(F.col("size") >= CROWDED_FROM)), BUCKET, "inner"
    )
    pivot_expr = F.mode("first", deterministic=True).alias("clique")
    assignments = store(skewed_entries.groupBy("id", "copies").agg(pivot_expr))
    pivot_ids = store(assignments.rows.select("clique").distinct())
    pivots = vectors.toDF("clique", "pivot").join(pivot_ids.join_side, "clique")
    pairs = lookup_join(
        vectors.join(assignments.join_side, "id"), store(pivots), ["clique"]
    )

    def dot_sql(left_column: str, right_column: str) -> str:
        products = f"zip_with({left_column}, {right_column}, (a, b) -> double(a) * b)"
        return f"aggregate({products}, 0D, (total, product) -> total + product)"

    # Outside this range, the products may have overflowed or lost precision.
    norms = [f"sqrt({dot_sql(name, name)})" for name in ("vector", "pivot")]
    norms_in_range = " AND ".join(f"{norm} BETWEEN 1e-100 AND 1e100" for norm in norms)
    min_cosine = math.cos(math.acos(threshold) / 2) + COSINE_MARGIN
    members = pairs.filter(
        f"{norms_in_range} AND {dot_sql('vector', 'pivot')} >= {min_cosine}D * {' * '.join(norms)}"
    )
    return store(members.select("id", "clique", "copies"))


def _non_clique_pairs(
    tile: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pairs from :func:`get_tile_pairs`, masking out those within the same clique."""
    left, right, pair_mask = get_tile_pairs(tile)
    in_clique = np.asarray(tile["clique"].is_valid())
    clique_ids = tile["clique"].fill_null(0).to_numpy()
    same_clique = (
        in_clique[left, None]
        & in_clique[right]
        & (clique_ids[left, None] == clique_ids[right])
    )
    return left, right, pair_mask & ~same_clique


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, an exact operation, so that squaring cannot overflow."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)
