"""Test the sharded n-gram automaton against the smoothing formula applied token by token."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    table,
    split_words,
)
from tideload.llm import exchange, language_model
from tideload.llm.automaton import Smoothing
from tideload.llm.language_model import score_texts

START, END = 0, 1


class ReferenceModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order, self.counts = order, Counter()
        for tokens in map(self.tokens, texts):
            for length in range(1, order + 1):
                self.counts.update(zip(*(tokens[offset:] for offset in range(length))))
        self.vocabulary = [
            ngram[0] for ngram in self.counts if len(ngram) == 1 and ngram != (START,)
        ]
        self.total = sum(self.counts[(token,)] for token in self.vocabulary)

    @staticmethod
    def tokens(text: str | None) -> tuple:
        return START, *split_words(text, fold_case=True), END

    def probability(self, ngram: tuple) -> float:
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / (
                self.total + 0.5 * (len(self.vocabulary) + 1)
            )
        context_count = self.counts[ngram[:-1]]
        mass = Smoothing().mass(context_count)
        return (self.counts[ngram] + mass * self.probability(ngram[1:])) / (
            context_count + mass
        )

    def score(self, text: str | None, order: int) -> float:
        tokens = self.tokens(text)
        ngrams = (
            tokens[max(end - order, 0) : end] for end in range(2, len(tokens) + 1)
        )
        return sum(math.log10(self.probability(ngram)) for ngram in ngrams)


def generate_markov_text(length: int, seed: int) -> str:
    """Generate synthetic text in which each word usually depends on the previous word."""
    rng, word_id, words = random.Random(seed), 0, []
    for _ in range(length):
        follows_chain = rng.random() < 0.9
        word_id = (
            (3 * word_id + rng.choice([1, 2])) % 40
            if follows_chain
            else rng.randrange(999)
        )
        words.append(rng.choice("wW") + str(word_id))
    return " ".join(words)


TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    generate_markov_text(20_000, 0),
    *(generate_markov_text(n, n) for n in range(120)),
]


@pytest.mark.parametrize(("order", "bits_per_hop"), [(1, 9), (3, 9), (4, 2)])
def test_scores_match_reference_model(spark, monkeypatch, order, bits_per_hop):
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", 2000)
    monkeypatch.setattr(exchange, "GROUP_ENTRIES", 1000)
    monkeypatch.setattr(exchange, "BITS_PER_HOP", bits_per_hop)
    docs = documents(spark, enumerate(TEXTS)).withColumns(
        {"score": F.lit(1), "block": F.lit(1)}
    )
    rows = collect_by_id(score_texts(docs, F.col("doc_id") % 5 == 1, order))

    model = ReferenceModel(
        [text for doc_id, text in enumerate(TEXTS) if doc_id % 5 != 1], order
    )
    assert len(rows) == len(TEXTS)
    for doc_id, text in enumerate(TEXTS):
        tokens = model.tokens(text)[1:]
        n_known = sum(model.counts[(token,)] > 0 for token in tokens)
        assert rows[doc_id][1:5] == (doc_id % 5 == 1, len(tokens), n_known, model.total)
        assert rows[doc_id].base_score == pytest.approx(model.score(text, 1), rel=1e-9)
        assert rows[doc_id].score == pytest.approx(model.score(text, order), rel=1e-9)
    gain = sum(row.score - row.base_score for row in rows.values() if row.held_out)
    assert gain > 500 if order > 1 else gain == 0


def test_reference_probabilities_sum_to_one():
    model = ReferenceModel(TEXTS, 3)
    for context in [(START,), ("w1", "w4"), ("w1", "new"), ("new", "w1")]:
        total = sum(
            model.probability((*context, token)) for token in [*model.vocabulary, "new"]
        )
        assert total == pytest.approx(1)


def test_counts_rows_with_duplicate_and_null_ids(spark):
    rows = [(1, "a", False), (1, "a", False), (None, "a b", False), (None, "c", None)]
    docs = table(spark, "doc_id bigint, text string, aside boolean", rows)
    row_counts = Counter(row[:5] for row in score_texts(docs, F.col("aside")).collect())
    assert row_counts == {
        (1, False, 2, 2, 7): 2,
        (None, False, 3, 3, 7): 1,
        (None, True, 2, 1, 7): 1,
    }


def test_identical_rows_with_null_ids_are_distributed_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", 100)
    df = spark.range(499, numPartitions=1).selectExpr(
        "bigint(NULL) id", "'a b c' AS text"
    )
    blocks = language_model._pack_blocks(df).toArrow()
    assert len(blocks["block"].unique()) == len(blocks) == 20
    assert max(len(language_model._unpack_block(blocks[i:])) for i in range(20)) == 25


def test_handles_empty_training_set_and_empty_input(spark):
    (row,) = score_texts(documents(spark, [(1, "a b")]), F.lit(True)).collect()
    assert row[1:] == (True, 3, 0, 0, 0.0, 0.0, 1.0)
    assert score_texts(documents(spark, []), F.lit(False)).collect() == []
