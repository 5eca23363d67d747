"""Tests for rank-one updates and PCA whitening against a reference eigendecomposition."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import collect_by_id, table
from tideload.llm import plans, whitening
from tideload.llm.spectra import Spectrum, solve_secular

RNG = np.random.default_rng(5)
POINT_CLOUDS = {
    "round": RNG.standard_normal((60, 12)),
    "far from the origin": RNG.standard_normal((60, 12)) + 1e4,
    "graded": RNG.standard_normal((60, 20)) * 10.0 ** -np.arange(20),
    "tied": np.vstack([np.eye(8), -np.eye(8)] * 2),
    "flat": RNG.standard_normal((60, 2)) @ RNG.standard_normal((2, 9)),
    "one point": np.ones((5, 3)),
}
INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 0.0],
    [math.nan, 0.0, 0.0],
    [math.inf, 0.0, 0.0],
    [1.0] * 50_000,
]


def create_embeddings_df(spark, vectors):
    embeddings = (
        vector.tolist() if isinstance(vector, np.ndarray) else vector
        for vector in vectors
    )
    return table(spark, "vec_id bigint, embedding array<double>", enumerate(embeddings))


def test_secular_solver_resolves_roots_near_poles():
    poles = np.array([0, 1e-14, 0.5, 0.5 + 1e-13, 1])
    weights = np.array([1e-7, 1, -1e-9, 0.3, 1e-12])
    roots, rotation = solve_secular(poles, weights)
    matrix = np.diag(poles) + np.outer(weights, weights)
    assert roots == pytest.approx(np.linalg.eigvalsh(matrix), abs=1e-14)
    assert rotation.T @ rotation == pytest.approx(np.eye(5), abs=1e-14)
    assert rotation * roots @ rotation.T == pytest.approx(matrix, abs=1e-14)


@pytest.mark.parametrize("cloud", POINT_CLOUDS.values(), ids=POINT_CLOUDS)
def test_updates_and_merges_reconstruct_scatter_matrix(cloud):
    spectrum = Spectrum.empty(cloud.shape[1])
    other = Spectrum.empty(cloud.shape[1])
    for i, row in enumerate(cloud):
        (spectrum if i % 3 else other).add(1, row, [])
    spectrum.merge(other)

    scatter = np.cov(cloud.T, bias=True) * len(cloud)
    assert spectrum.count == len(cloud) and spectrum.mean == pytest.approx(
        cloud.mean(axis=0)
    )
    assert spectrum.basis * spectrum.values @ spectrum.basis.T == pytest.approx(
        scatter, abs=1e-9
    )
    assert spectrum.basis.T @ spectrum.basis == pytest.approx(
        np.eye(len(scatter)), abs=1e-13
    )


@pytest.mark.parametrize("partitions, block_rows", [(1, None), (3, 1), (18, 7)])
def test_components_are_independent_of_partitioning_and_block_size(
    spark, partitions, block_rows
):
    rng = np.random.default_rng(1)
    cloud = rng.standard_normal((150, 16)) @ rng.standard_normal((16, 16)) + 1e6
    cloud[::3] = cloud[0]
    embeddings_df = create_embeddings_df(spark, cloud).repartition(partitions, "vec_id")
    model = whitening.fit(embeddings_df, components=3, block_rows=block_rows)

    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(cloud.T, bias=True))
    assert model.variances == pytest.approx(eigenvalues[:-4:-1], rel=1e-9)
    assert model.explained == pytest.approx(
        eigenvalues[:-4:-1] / eigenvalues.sum(), rel=1e-9
    )
    assert np.abs(model.components.T @ eigenvectors[:, :-4:-1]) == pytest.approx(
        np.eye(3), abs=1e-8
    )


def test_excludes_invalid_vectors_and_zero_variance_components(spark):
    square = [[x, y, 5.0] for x in (-1.0, 1.0) for y in (-1.0, 1.0)]
    embeddings_df = create_embeddings_df(spark, square + INVALID_VECTORS).selectExpr(
        "*", "'x' whitened", "1 vector", "2 input"
    )
    model = whitening.fit(embeddings_df)
    assert (model.count, model.variances) == (4, pytest.approx([1, 1]))
    assert model.identity_error(embeddings_df) < 1e-12

    result = collect_by_id(model.transform(embeddings_df), "vec_id")
    assert [np.hypot(*result[vec_id].whitened) for vec_id in range(4)] == pytest.approx(
        [2**0.5] * 4
    )
    assert all(row.whitened is None for vec_id, row in result.items() if vec_id >= 4)
    assert result[0].__fields__ == [
        "vec_id",
        "embedding",
        "vector",
        "input",
        "whitened",
    ]


@pytest.mark.parametrize(
    "rows", [[], [None], [[0.5, 0.25]] * 3], ids=["none", "null", "equal"]
)
def test_input_without_variance_yields_no_components(spark, tmp_path, rows):
    create_embeddings_df(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert plans.whitened_vectors(spark, str(tmp_path)).collect() == []


def test_whitened_vectors_plan_matches_reference(spark, data_dir, tmp_path):
    sample_vectors = pq.read_table(data_dir / "sf0.001/embeddings.parquet")[
        "embedding"
    ].to_pylist()
    valid_vectors = sample_vectors + sample_vectors[:1] * 200 + [[-0.0] * 64]
    create_embeddings_df(spark, valid_vectors + INVALID_VECTORS).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    result_df = plans.whitened_vectors(spark, str(tmp_path))
    assert (
        " ".join(dict(result_df.dtypes).values())
        == "bigint int bigint bigint double double double"
    )
    rows = result_df.orderBy("vec_id", "component").toPandas()
    rows, invalid_rows = rows[: 4 * len(valid_vectors)], rows[4 * len(valid_vectors) :]
    assert len(invalid_rows) == 2 * 4 and invalid_rows[
        ["deviation", "whitened"]
    ].isna().all(axis=None)

    quantized = np.floor(256 * np.array(valid_vectors)).astype(np.int64)
    unique_points = np.unique(quantized, axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(unique_points.T, bias=True))
    expected = (
        (quantized - unique_points.mean(axis=0))
        @ eigenvectors[:, :-5:-1]
        / np.sqrt(eigenvalues[:-5:-1])
    )
    whitened = rows.whitened.to_numpy().reshape(-1, 4)
    deviations = (
        (len(unique_points) * quantized - unique_points.sum(axis=0)) ** 2
    ).sum(axis=1)
    assert whitened * np.sign(whitened[0] * expected[0]) == pytest.approx(
        expected, abs=1e-10
    )
    assert rows.deviation.tolist() == deviations.repeat(4).tolist() and {*rows.n} == {
        len(unique_points)
    }
    assert rows.explained[:4].tolist() == pytest.approx(
        eigenvalues[:-5:-1] / eigenvalues.sum(), rel=1e-12
    )
    assert rows.identity_error.nunique() == 1 and rows.identity_error[0] < 1e-12


@pytest.mark.parametrize("cloud", ["round", "one point"])
def test_reloaded_model_transforms_new_vectors_identically(spark, tmp_path, cloud):
    model = whitening.fit(
        create_embeddings_df(spark, POINT_CLOUDS[cloud]), components=3
    )
    model.save(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        model.save(spark, str(tmp_path))

    loaded_model = whitening.WhiteningModel.load(spark, str(tmp_path))
    assert (loaded_model.count, loaded_model.total_variance) == (
        model.count,
        model.total_variance,
    )
    unseen_df = create_embeddings_df(spark, [*(POINT_CLOUDS[cloud][:3] + 1), None])
    assert sorted(loaded_model.transform(unseen_df).collect()) == sorted(
        model.transform(unseen_df).collect()
    )
