"""Quality classifier using calibrated kernel ridge regression on document statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. The normal equations
are accumulated per partition, so training uses all labels but collects only a fixed-size matrix to
the driver. Isotonic regression then calibrates the ridge scores into probabilities.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideload.llm.batches import (
    Columns,
    map_batches,
    slice_batches,
    to_lists,
    to_matrix,
    with_computed_columns,
)
from tideload.llm.line_rules import SYMBOLS
from tideload.llm.words import WordBatch
from tideload.operators.joins import store

CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    SYMBOLS,
    "!?",
    ".",
    ",;:",
    "\n",
)
REPEAT_WINDOWS = (1, 5)
N_STATISTICS = 4 + len(REPEAT_WINDOWS) + len(CHARACTER_CLASSES)
SHORT_WORD_LENGTH = 3
MAX_DEVIATIONS = 4.0
# Bin width and clipping range for the ridge scores used to fit the calibration.
SCORE_STEP = 0.002
SCORE_RANGE = (-1.0, 2.0)


def with_text_statistics(docs_df: DataFrame, text_col: str = "text") -> DataFrame:
    """Append ``statistics``: length, word shape, repetition and character class features.

    The features depend only on the full text and are all 0 for a null or empty text. An existing
    ``statistics`` column is replaced.
    """
    schema = pa.schema({"statistics": pa.list_(pa.float64())})
    return with_computed_columns(
        docs_df, F.col(text_col).cast("string"), _statistics, schema
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Feature map from statistics to vectors whose dot products approximate a Gaussian kernel."""

    means: np.ndarray
    deviations: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: pa.ListArray) -> np.ndarray:
        z_scores = (to_matrix(statistics) - self.means) / self.deviations
        angles = z_scores.clip(-MAX_DEVIATIONS, MAX_DEVIATIONS) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights``, the positive class ``prior`` (the intercept) and the calibration knots."""

    features: FourierFeatures
    weights: np.ndarray
    prior: float
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics_df: DataFrame) -> DataFrame:
        """Append ``score``, the probability of label 1, to :func:`with_text_statistics` output.

        Rows are scored independently, so duplicates are preserved and identical texts get the same
        score. An existing ``score`` column is replaced. Empty input returns an empty DataFrame.
        """

        def predict_probabilities(statistics: pa.ListArray) -> Columns:
            raw_scores = self.prior + self.features(statistics) @ self.weights
            return [
                np.interp(raw_scores, self.ridge_scores, self.probabilities).round(9)
            ]

        schema = pa.schema({"score": pa.float64()})
        return with_computed_columns(
            statistics_df, F.col("statistics"), predict_probabilities, schema
        )


def fit(
    train_df: DataFrame,
    label: str = "label",
    frequencies: int = 128,
    bandwidth: float = 4.0,
    l2_penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all rows from :func:`with_text_statistics` whose ``label`` is 0 or 1.

    Rows with a null or any other label are ignored, and rows are not deduplicated. With only one
    class, every score equals that class; with no examples, every score is 0.5. ``bandwidth`` is the
    kernel width in standard deviations. The calibration is fitted on leave-one-out scores, which
    have a closed form for ridge regression, so no holdout set is needed.
    """
    moments = {
        f"{name} {index}": F.expr(f"zeroifnull({name}(statistics[{index}]))")
        for name in ("avg", "stddev_pop")
        for index in range(N_STATISTICS)
    }
    labelled_df = train_df.select(
        "statistics", F.col(label).cast("double").alias("label")
    )
    labelled_df = labelled_df.filter("label IN (0, 1)")
    stored = store(labelled_df, prior=F.coalesce(F.avg("label"), F.lit(0.5)), **moments)
    means, stddevs = np.reshape(
        [stored.metrics[name] for name in moments], (2, -1)
    ).round(9)
    frequency_matrix = (
        np.random.default_rng(seed).standard_normal((N_STATISTICS, frequencies))
        / bandwidth
    )
    feature_map = FourierFeatures(
        means, np.where(stddevs > 0, stddevs, 1.0), frequency_matrix
    )

    prior = stored.metrics["prior"]
    gram, rhs = _normal_equations(stored.rows, feature_map, prior)
    # Avoid LU decomposition, which hangs in some OpenBLAS builds after the process has forked.
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    inverse = eigenvectors / (eigenvalues + l2_penalty) @ eigenvectors.T
    weights = inverse @ rhs

    def score_leave_one_out(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "statistics"):
            features = feature_map(batch["statistics"])
            labels = batch["label"].to_numpy()
            leverage = (features @ inverse * features).sum(axis=1)
            scores = labels - (labels - prior - features @ weights) / (1 - leverage)
            yield np.round(scores.clip(*SCORE_RANGE) / SCORE_STEP) * SCORE_STEP, labels

    schema = pa.schema({"score": pa.float64(), "label": pa.float64()})
    bins = map_batches(stored.rows, score_leave_one_out, schema).groupBy("score")
    bins = sorted(bins.agg(F.sum("label"), F.count("*")).collect())
    return QualityModel(
        feature_map,
        weights,
        prior,
        *fit_isotonic_regression(bins or [(prior, prior, 1)]),
    )


def fit_isotonic_regression(
    bins: list[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on (score, label sum, count) bins sorted by score.

    Return each pool's mean score and mean label, the knots of the non-decreasing calibration curve.
    """
    pools = []
    for score, positives, count in bins:
        pool = np.array([score * count, positives, count])
        while pools and pools[-1][1] * pool[2] > pool[1] * pools[-1][2]:
            pool += pools.pop()
        pools.append(pool)
    score_sums, positives, counts = np.transpose(pools)
    return score_sums / counts, positives / counts


def _normal_equations(
    train_df: DataFrame, feature_map: FourierFeatures, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'(y - prior) for feature matrix Z, summing per partition, then by cell."""
    n_features = 2 * feature_map.frequencies.shape[1]

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros((n_features, n_features + 1))
        for batch in slice_batches(batches, "statistics"):
            features = feature_map(batch["statistics"])
            sums += features.T @ np.c_[features, batch["label"].to_numpy() - prior]
        cell_indices = np.flatnonzero(np.triu(sums))
        yield cell_indices, sums.ravel()[cell_indices]

    schema = pa.schema({"cell": pa.int64(), "value": pa.float64()})
    cell_sums = (
        map_batches(train_df, compute_partial_sums, schema)
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    upper = np.zeros((n_features, n_features + 1))
    upper.ravel()[cell_sums[0].to_numpy()] = cell_sums[1].to_numpy()
    return upper[:, :-1] + np.triu(upper[:, :-1], 1).T, upper[:, -1]


def _statistics(texts: pa.Array) -> Columns:
    words = WordBatch(texts)
    char_counts = words.characters()
    word_divisor = np.maximum(words.counts, 1)
    adjacent_repeats = np.flatnonzero(
        (np.diff(words.hashes) == 0) & (np.diff(words.text_of) == 0)
    )
    word_feature_counts = [
        words.count_per_text(words.ends - words.starts <= SHORT_WORD_LENGTH),
        words.count_per_text(adjacent_repeats),
        *map(words.repeated, REPEAT_WINDOWS),
    ]
    char_class_counts = list(map(words.occurrences, CHARACTER_CLASSES))
    # Log and square root transforms keep outlier documents from dominating the feature scale.
    log_sizes = np.log1p([words.counts, char_counts / word_divisor])
    sqrt_ratios = np.sqrt(
        [
            *(word_feature_counts / word_divisor),
            *(char_class_counts / np.maximum(char_counts, 1)),
        ]
    )
    return [to_lists(np.vstack([log_sizes, sqrt_ratios]).T)]
