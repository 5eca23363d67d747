"""Test the quality classifier's held-out accuracy and check its components against references."""

from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    split_words,
)
from tideload.llm import plans
from tideload.llm.batches import to_lists
from tideload.llm.classifier import (
    CHARACTER_CLASSES,
    N_STATISTICS,
    SCORE_STEP,
    fit,
    fit_isotonic_regression,
    with_text_statistics,
)


def test_held_out_recall_meets_threshold_for_each_class(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    scores_df = plans.quality_scores(spark, sf_dir)
    rows = scores_df.join(
        plans.read_table(spark, sf_dir, "labels"), "doc_id", "left"
    ).collect()
    assert len(rows) == plans.read_table(spark, sf_dir, "documents").count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.quality == label
        ]
        assert np.mean(is_correct) >= 0.85


def test_kernel_ridge_fits_circular_decision_boundary(spark):
    points = np.zeros((1500, N_STATISTICS))
    points[:, :2] = np.random.default_rng(0).standard_normal((1500, 2))
    labels = (np.linalg.norm(points, axis=1) < 1.2).astype(int)
    rows = zip(points[:1000].tolist(), labels.tolist())
    model = fit(
        table(spark, "statistics array<double>, label int", rows), bandwidth=1.0
    )

    features = model.features(to_lists(points))
    residuals = labels[:1000] - model.prior - features[:1000] @ model.weights
    assert features[:1000].T @ residuals == pytest.approx(0.1 * model.weights, abs=1e-8)
    squared_distances = (((points - points[0]) / model.features.deviations) ** 2).sum(
        axis=1
    )
    assert np.abs(features @ features[0] - np.exp(-squared_distances / 2)).mean() < 0.1

    held_out_df = model.score(
        table(spark, "statistics array<double>", zip(points[1000:].tolist()))
    )
    assert (
        np.mean(
            (np.array([row.score for row in held_out_df.collect()]) - labels[1000:])
            ** 2
        )
        < 0.03
    )


def compute_reference_statistics(text: str | None) -> list[float]:
    text, words = text or "", split_words(text)

    def count_repeated_ngram_words(width: int) -> int:
        ngrams = [
            tuple(words[pos : pos + width]) for pos in range(len(words) - width + 1)
        ]
        starts = [pos for pos, ngram in enumerate(ngrams) if ngrams.count(ngram) > 1]
        return len({pos + offset for pos in starts for offset in range(width)})

    n_words = max(len(words), 1)
    n_chars = sum(map(len, words))
    n_short_words = sum(len(word.encode()) <= 3 for word in words)
    word_counts = [
        n_short_words,
        sum(a == b for a, b in pairwise(words)),
        count_repeated_ngram_words(1),
        count_repeated_ngram_words(5),
    ]
    char_class_counts = [sum(map(text.count, chars)) for chars in CHARACTER_CLASSES]
    ratios = [n / n_words for n in word_counts] + [
        n / max(n_chars, 1) for n in char_class_counts
    ]
    return [*np.log1p([len(words), n_chars / n_words]), *np.sqrt(ratios)]


def test_text_statistics_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(9, 1)}\n" * 3,
        "No no no, 42 <b>é é!?",
        generate_text(300, 2),
    ]
    for row in with_text_statistics(documents(spark, enumerate(texts))).collect():
        assert row.statistics == pytest.approx(compute_reference_statistics(row.text))


def test_calibration_uses_leave_one_out_scores(spark):
    points = np.random.default_rng(1).standard_normal((40, N_STATISTICS))
    labels = (points[:, 0] > 0).astype(int)
    rows = zip(points.tolist(), labels.tolist())
    model = fit(
        table(spark, "statistics array<double>, label int", rows), frequencies=8
    )

    features = model.features(to_lists(points))
    bins = defaultdict(list)
    for held_out_index, label in enumerate(labels):
        x_train = np.delete(features, held_out_index, 0)
        y_train = np.delete(labels, held_out_index) - model.prior
        weights = (
            np.linalg.pinv(x_train.T @ x_train + 0.1 * np.eye(16)) @ x_train.T @ y_train
        )
        bins[
            round((model.prior + features[held_out_index] @ weights) / SCORE_STEP)
        ].append(label)
    expected = fit_isotonic_regression(
        [(n * SCORE_STEP, sum(bins[n]), len(bins[n])) for n in sorted(bins)]
    )
    assert np.array([model.ridge_scores, model.probabilities]) == pytest.approx(
        np.array(expected)
    )


def test_adjacent_violators_are_pooled():
    scores, probabilities = fit_isotonic_regression(
        [(0.0, 0, 2), (0.2, 3, 3), (0.6, 0, 1), (1.0, 4, 4)]
    )
    assert scores == pytest.approx([0, 0.3, 1])
    assert probabilities == pytest.approx([0, 0.75, 1])


@pytest.mark.parametrize(("label", "score"), [(1, 1.0), (None, 0.5)])
def test_scores_edge_case_rows_with_single_class_or_no_labels(spark, label, score):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(200_000, 1)]
    docs = documents(spark, ((None, text) for text in texts))
    statistics_df = with_text_statistics(
        docs.withColumns({"label": F.lit(label), "score": F.lit("old")})
    )
    model = fit(statistics_df)
    rows = model.score(statistics_df).collect()
    assert [row.score for row in rows] == [score] * len(texts)
    assert rows[0].statistics == rows[1].statistics == [0] * N_STATISTICS
    assert model.score(with_text_statistics(documents(spark, []))).collect() == []
