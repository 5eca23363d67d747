"""Test near-duplicate vector detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import collect_by_id, find_connected_components, table
from tideload.llm import embeddings, tiles
from tideload.llm.batches import to_lists, to_matrix
from tideload.llm.embeddings import HyperplaneLshIndex, fit_index, near_duplicates

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, kept string"
INVALID_VECTORS = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]


def generate_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(unit.shape)
    orthogonal -= (orthogonal * unit).sum(axis=1, keepdims=True) * unit
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal


def generate_correlated_vectors(count: int, rng: np.random.Generator) -> np.ndarray:
    """Generate unit vectors with a pairwise cosine similarity of about 0.7."""
    return generate_vectors_at_cosine(np.ones((count, 64)), math.sqrt(0.7), rng)


def create_vector_table(vectors: np.ndarray) -> pa.Table:
    return pa.table({"id": np.arange(len(vectors)), "vector": to_lists(vectors)})


def count_candidate_pairs(index: HyperplaneLshIndex, vectors: np.ndarray) -> int:
    codes = to_matrix(index.hash(create_vector_table(vectors).to_batches()[0])[-1])
    bucket_sizes = np.concatenate(
        [np.unique(table_codes, return_counts=True)[1] for table_codes in codes.T]
    )
    return (bucket_sizes * (bucket_sizes - 1) // 2).sum()


def test_degrees_and_components_match_brute_force(spark, monkeypatch, no_broadcast):
    monkeypatch.setattr(tiles, "BLOCK_MEMBERS", 25)
    monkeypatch.setattr(embeddings, "CROWDED_FROM", 25)
    rng = np.random.default_rng(0)
    base = rng.standard_normal((150, 32))
    clusters = generate_vectors_at_cosine(np.repeat(base[:1], 100, axis=0), 0.95, rng)
    tight_clusters = generate_vectors_at_cosine(
        np.repeat(base[:2], 80, axis=0), 0.99, rng
    )
    clusters = np.vstack([clusters, tight_clusters, tight_clusters[-9:]])
    above_threshold = generate_vectors_at_cosine(base[:40], 0.9001, rng)
    below_threshold = generate_vectors_at_cosine(base[40:80], 0.8999, rng)
    vectors = rng.permutation(
        np.vstack(
            [
                base,
                clusters,
                clusters[:9],
                3 * base[:5],
                above_threshold,
                below_threshold,
            ]
        )
    )
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = np.argwhere(np.triu(unit @ unit.T >= 0.9, 1)).tolist()

    df = table(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    actual = collect_by_id(near_duplicates(df, recall=1 - 1e-6), "vec_id")
    labels = {vec_id: (row.component_id, row.n_links) for vec_id, row in actual.items()}
    assert labels == find_connected_components(range(len(vectors)), edges)
    assert all(
        row.kept == (vec_id == row.component_id) for vec_id, row in actual.items()
    )


def test_tiling_pairs_clique_only_with_non_members_in_same_bucket(spark):
    members_df = spark.range(30_000).selectExpr(
        "id", "id % 2 AS bucket", "nullif(id > 0, false) AS c"
    )
    tile_groups = tiles.replicate_to_tiles(members_df, ["bucket"], "id", "c").groupBy(
        "bucket", *tiles.POSITION
    )
    tile_sizes = tile_groups.count().collect()
    assert {row.bucket for row in tile_sizes} == {0}
    assert sum(row["count"] - 1 for row in tile_sizes) == 14_999
    assert max(row["count"] for row in tile_sizes) < 1.2 * tiles.BLOCK_MEMBERS


@pytest.mark.parametrize("table_size", [100, 10**6, 10**10])
def test_default_recall_holds_at_threshold_across_table_sizes(table_size):
    rng = np.random.default_rng(1)
    index = HyperplaneLshIndex.sized(table_size, 0.9, 0.995, 0)
    vectors = rng.standard_normal((1000, 64))
    paired_vectors = to_lists(
        np.vstack([vectors, generate_vectors_at_cosine(vectors, 0.9, rng)])
    )
    codes = to_matrix(
        index.hash(pa.record_batch({"id": range(2000), "vector": paired_vectors}))[-1]
    )
    assert (codes[:1000] == codes[1000:]).any(axis=1).mean() >= 0.98


def test_candidate_pairs_grow_subquadratically_for_correlated_vectors(spark):
    vectors = generate_correlated_vectors(40_000, np.random.default_rng(2))
    pair_counts = []
    for subset in (vectors[:10_000], vectors):
        index = fit_index(
            spark.createDataFrame(create_vector_table(subset)), 0.9, 0.995, 0
        )
        pair_counts.append(count_candidate_pairs(index, subset))
    assert pair_counts[1] < 4**1.7 * pair_counts[0]
    assert (
        pair_counts[1]
        < count_candidate_pairs(
            HyperplaneLshIndex.sized(40_000, 0.9, 0.995, 0), vectors
        )
        / 2
    )


def test_duplicates_and_tight_clusters_do_not_increase_hash_length(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((10_000, 64))
    duplicates = np.repeat(base[:2], 5000, axis=0)
    vectors = np.vstack(
        [
            base,
            duplicates[:5000],
            generate_vectors_at_cosine(duplicates[5000:], 0.99, rng),
        ]
    )
    index = fit_index(
        spark.createDataFrame(create_vector_table(vectors)), 0.9, 0.995, 0
    )
    assert index == HyperplaneLshIndex.sized(20_000, 0.9, 0.995, 0)


def test_recall_against_brute_force_holds_for_correlated_vectors(spark):
    rng = np.random.default_rng(4)
    base = generate_correlated_vectors(7500, rng)
    vectors = np.vstack([base, generate_vectors_at_cosine(base[:500], 0.9001, rng)])
    expected = np.array([(vectors @ vector >= 0.9).sum() - 1 for vector in vectors])

    df = spark.createDataFrame(create_vector_table(vectors))
    assert fit_index(df, 0.9, 0.995, 0).bits > embeddings.MIN_BITS
    actual = collect_by_id(near_duplicates(df, id_column="id", vector="vector"), "id")
    degrees = np.array([actual[vec_id].n_links for vec_id in range(len(vectors))])
    assert (degrees <= expected).all()
    assert degrees.sum() >= 0.98 * expected.sum() >= 980


def test_handles_edge_case_vectors_and_ids(spark):
    rows = [
        *enumerate(INVALID_VECTORS * 2),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0] * 3),
    ]
    rows += [(22, [1.0] * 3), (None, [1.0] * 3)]
    actual = collect_by_id(
        near_duplicates(table(spark, EMBEDDINGS_SCHEMA, rows)), "vec_id"
    )
    expected = {vec_id: (0, vec_id, True) for vec_id in [*range(12), 22]}
    expected |= {20: (1, 20, True), 21: (1, 20, False)}
    assert {vec_id: row[1:] for vec_id, row in actual.items()} == expected


def test_cosine_threshold_is_inclusive_even_in_high_dimensions(spark):
    # Both vectors have norm 10, and their dot product is 90.
    left = [10.0, 0.0, 0.0, 0.0]
    right = [9.0, 3.0, 3.0, 1.0]
    zeros = [0.0] * 20_000
    rows = enumerate(
        [left, right, zeros + left, zeros + right, [*left, 0.0], [*right, 1e-6]]
    )
    actual = collect_by_id(
        near_duplicates(table(spark, EMBEDDINGS_SCHEMA, rows), recall=1 - 1e-6),
        "vec_id",
    )
    assert [actual[vec_id].component_id for vec_id in range(6)] == [0, 0, 2, 2, 4, 5]


def test_keeps_all_rows_when_all_vectors_are_invalid(spark):
    actual = near_duplicates(
        table(spark, EMBEDDINGS_SCHEMA, enumerate(INVALID_VECTORS))
    ).collect()
    assert [row.kept for row in actual] == [True] * len(INVALID_VECTORS)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(table(spark, EMBEDDINGS_SCHEMA, [])).collect() == []
