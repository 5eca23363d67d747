"""PCA whitening of embeddings using incremental eigendecomposition.

1. Each task accumulates its vectors into a local spectrum using centred rank-one updates.
2. The spectra are merged by tree aggregation, with one such update per eigenpair.
3. A second pass projects the vectors onto the leading eigenvectors. The small covariance of those
   projections gives the final components (Rayleigh-Ritz), free of the updates' rounding errors.

Vectors are never shuffled, and only one spectrum and one small matrix are collected to the driver.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tideload.llm.batches import (
    Columns,
    map_batches,
    slice_batches,
    to_lists,
    with_computed_columns,
)
from tideload.llm.spectra import EPSILON, Spectrum
from tideload.sources.files import Folder

# Number of eigenvectors used in the refinement pass beyond those requested.
EXTRA_COMPONENTS = 8
FAN_IN = 16
MODEL_FILE = "whitening.npz"

SUMMARY_SCHEMA = pa.schema({"sender": pa.int64(), "numbers": pa.list_(pa.float64())})


@dataclass(frozen=True)
class WhiteningModel:
    """The principal components of ``count`` vectors, based on their population covariance.

    ``components`` holds unit column vectors, ordered by descending ``variances`` and signed so that
    each one's largest-magnitude entry is positive. ``total_variance`` is the covariance's trace.
    """

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> WhiteningModel:
        """Load a saved model from a folder with no loss of precision."""
        with np.load(io.BytesIO(Folder(spark, folder).read(MODEL_FILE))) as arrays:
            fields = {
                name: array if array.ndim else array.item()
                for name, array in arrays.items()
            }
        return cls(**fields)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model so that new vectors can be whitened into the same space.

        Raises ``FileExistsError`` if the folder already has a model, because vectors whitened by
        different fits are not comparable.
        """
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        if not Folder(spark, folder).create(MODEL_FILE, buffer.getvalue()):
            raise FileExistsError(f"{folder} already holds a model")

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def transform(self, df: DataFrame, vector_column: str = "embedding") -> DataFrame:
        """Append ``whitened``: the centred vector's component scores, scaled to unit variance.

        The result is null for vectors that :func:`fit` would skip. Rows are whitened independently,
        so duplicates are preserved and ids are ignored. An existing ``whitened`` column is replaced.
        """

        def whiten(vectors: pa.Array) -> Columns:
            is_valid, matrix = _filter_valid_vectors(vectors, len(self.mean))
            indices = pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
            return [to_lists((matrix - self.mean) @ self._projection).take(indices)]

        schema = pa.schema({"whitened": pa.list_(pa.float64())})
        return with_computed_columns(
            df, _as_double_array(vector_column), whiten, schema
        )

    def identity_error(self, df: DataFrame, vector_column: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity."""
        if not len(self.variances):
            return 0.0
        _, covariance = _projected_moments(
            df.select(_as_double_array(vector_column)), self.mean, self._projection
        )
        return float(np.abs(covariance - np.eye(len(covariance))).max())

    @property
    def _projection(self) -> np.ndarray:
        return self.components / np.sqrt(self.variances)


def fit(
    df: DataFrame,
    components: int | None = None,
    vector_column: str = "embedding",
    dimension: int | None = None,
    block_rows: int | None = None,
) -> WhiteningModel:
    """Fit the leading ``components`` (all by default) to the vectors of length ``dimension``.

    ``dimension`` defaults to the most common length, or the smallest on a tie. Vectors that are
    null, have another length or contain null or non-finite entries are skipped. Duplicates all
    count, and other columns are ignored. Zero-variance directions cannot be whitened and are
    dropped, so empty or constant input produces no components. For tied variances, any orthonormal
    basis of their eigenspace may be returned. Memory use is quadratic in the dimension and
    independent of the row count.

    Each task processes ``block_rows`` vectors at a time. A block centred on its own mean reduces to
    at most ``dimension`` rank-one terms. With the default, the dimension squared, each vector costs
    about as much as its outer product; with 1, each vector is a separate update.
    """
    if any(
        value is not None and value < 1 for value in (components, dimension, block_rows)
    ):
        raise ValueError("components, dimension and block_rows must be positive")
    vectors_df = df.select(_as_double_array(vector_column))
    dimension = (
        dimension or vectors_df.agg(most_common_length("vector")).first()[0] or 1
    )
    block_rows = block_rows or dimension**2

    def compute_spectrum(matrices: Iterable[np.ndarray]) -> np.ndarray:
        spectrum = Spectrum.empty(dimension)
        for block in _centred_blocks(matrices, block_rows):
            spectrum.add(*block)
        return _pack_spectrum(spectrum)

    def merge_spectra(partials: list[np.ndarray]) -> np.ndarray:
        non_empty = [
            _unpack_spectrum(packed, dimension) for packed in partials if packed[0]
        ]
        return (
            _pack_spectrum(reduce(Spectrum.merge, non_empty))
            if non_empty
            else partials[0]
        )

    spectrum = _unpack_spectrum(
        _tree_aggregate(vectors_df, dimension, compute_spectrum, merge_spectra),
        dimension,
    )
    tolerance = 8 * dimension * EPSILON * spectrum.values[-1]
    rank = int((spectrum.values > tolerance).sum())
    if not rank:
        return WhiteningModel(
            spectrum.count, spectrum.mean, np.empty((dimension, 0)), np.empty(0), 0.0
        )

    num_components = min(components or rank, rank)
    subspace, _ = np.linalg.qr(
        spectrum.basis[:, ::-1][:, : min(num_components + EXTRA_COMPONENTS, rank)]
    )
    mean_offset, covariance = _projected_moments(vectors_df, spectrum.mean, subspace)
    variances, rotation = (
        array[..., ::-1][..., :num_components] for array in np.linalg.eigh(covariance)
    )
    axes = subspace @ rotation
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(num_components)])
    total_variance = float(spectrum.values.sum() / spectrum.count)
    return WhiteningModel(
        spectrum.count,
        spectrum.mean + subspace @ mean_offset,
        axes,
        variances,
        total_variance,
    )


def most_common_length(vector_column: str) -> Column:
    """Return an aggregate for the most common vector length; null if all are null or empty."""
    return F.mode(F.nullif(F.array_size(vector_column), F.lit(0)), deterministic=True)


def _as_double_array(vector_column: str) -> Column:
    return F.col(vector_column).cast("array<double>").alias("vector")


def _filter_valid_vectors(
    vectors: pa.Array, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of vectors with ``dimension`` finite entries, and those vectors as matrix rows."""
    is_valid = pc.list_value_length(vectors).fill_null(0).to_numpy() == dimension
    matrix = (
        vectors.filter(is_valid)
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, dimension)
    )
    is_finite = np.isfinite(matrix).all(axis=1)
    is_valid[np.flatnonzero(is_valid)] = is_finite
    return is_valid, matrix[is_finite]


def _centred_blocks(
    matrices: Iterable[np.ndarray], block_rows: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the count, mean and rank-one terms for each block of about ``block_rows`` vectors.

    A block is stored as the triangular QR factor of its rows with a column of ones prepended. The
    factor's first row gives the mean, and the rest have the same scatter matrix as the centred
    vectors.
    """

    def finalize_block() -> tuple[int, np.ndarray, np.ndarray]:
        return count, origin + factor[0, 1:] / factor[0, 0], factor[1:, 1:]

    count = 0
    for matrix in matrices:
        for start in range(0, len(matrix), block_rows):
            chunk = matrix[start : start + block_rows]
            if not count:
                origin, factor = chunk[0], np.empty((0, chunk.shape[1] + 1))
            augmented = np.column_stack([np.ones(len(chunk)), chunk - origin])
            factor, count = np.linalg.qr(
                np.vstack([factor, augmented]), "r"
            ), count + len(chunk)
            if count >= block_rows:
                yield finalize_block()
                count = 0
    if count:
        yield finalize_block()


def _projected_moments(
    vectors_df: DataFrame, origin: np.ndarray, axes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the mean and covariance after subtracting ``origin`` and projecting onto ``axes``."""
    gram_size = axes.shape[1] + 1

    def compute_gram(matrices: Iterable[np.ndarray]) -> np.ndarray:
        projected = (
            np.column_stack([np.ones(len(m)), (m - origin) @ axes]) for m in matrices
        )
        return sum(
            (rows.T @ rows for rows in projected), np.zeros((gram_size, gram_size))
        ).ravel()

    gram = _tree_aggregate(vectors_df, len(origin), compute_gram, sum).reshape(
        gram_size, gram_size
    )
    moments = gram / max(gram[0, 0], 1)
    mean = moments[0, 1:]
    return mean, moments[1:, 1:] - np.outer(mean, mean)


def _tree_aggregate(
    vectors_df: DataFrame,
    dimension: int,
    aggregate_partition: Callable[[Iterable[np.ndarray]], np.ndarray],
    combine: Callable[[list[np.ndarray]], np.ndarray],
) -> np.ndarray:
    """Apply ``aggregate_partition`` to each partition and combine the results ``FAN_IN`` at a time.

    Partial results are combined in a fixed order, so task retries are deterministic.
    """

    def compute_partial(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        matrices = (
            _filter_valid_vectors(batch["vector"], dimension)[1]
            for batch in slice_batches(batches, "vector")
        )
        yield [TaskContext.get().partitionId()], [aggregate_partition(matrices)]

    def combine_group(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        partials = [
            summary.values.to_numpy() for summary in group.sort_by("sender")["numbers"]
        ]
        return pa.table([[key[0].as_py()], [combine(partials)]], schema=SUMMARY_SCHEMA)

    partials_df, num_partitions = (
        map_batches(vectors_df, compute_partial, SUMMARY_SCHEMA),
        vectors_df.rdd.getNumPartitions(),
    )
    while num_partitions > 1:
        keyed_df = partials_df.withColumn("team", F.expr(f"sender DIV {FAN_IN}"))
        num_partitions = -(-num_partitions // FAN_IN)
        grouped = keyed_df.repartition(num_partitions, "team").groupBy("team")
        partials_df = grouped.applyInArrow(
            combine_group, from_arrow_schema(SUMMARY_SCHEMA)
        )
    collected = [np.array(row.numbers) for row in partials_df.collect()]
    return combine(collected) if collected else aggregate_partition([])


def _pack_spectrum(spectrum: Spectrum) -> np.ndarray:
    return np.r_[spectrum.count, spectrum.mean, spectrum.values, spectrum.basis.ravel()]


def _unpack_spectrum(packed: np.ndarray, dimension: int) -> Spectrum:
    rows = packed[1:].reshape(-1, dimension).copy()
    return Spectrum(int(packed[0]), rows[0], rows[1], rows[2:])
