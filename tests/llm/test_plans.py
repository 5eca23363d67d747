"""Test the predefined plans end to end against DuckDB and the SentencePiece library."""

import os
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from tests.comparing import assert_matches_sql, database
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_random_edits,
    generate_text,
    table,
)
from tideload.llm import pieces, plans, plans_sql
from tideload.llm.line_rules import COUNTS

EXACT_COLUMNS_BY_PLAN = {
    plans.similar_documents: (
        plans_sql.SIMILAR_DOCUMENTS,
        ["n_shingles", "component_id", "n_links"],
    ),
    plans.cleaned_documents: (plans_sql.TEXT_COUNTS, [*COUNTS, "base_failed"]),
    plans.source_mix: (plans_sql.SOURCE_TARGETS, ["size", "source_size", "target"]),
    plans.document_likelihoods: (
        plans_sql.UNIGRAM_SCORES,
        ["held_out", "n_tokens", "n_known", "train_tokens", "base_score"],
    ),
}


@pytest.fixture(scope="module")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory) -> str:
    """Write two copies of each synthetic edge-case text, including negative IDs and unusual sources."""
    base_text = generate_text(200, "story")
    texts = [
        *EDGE_CASE_TEXTS,
        base_text,
        base_text.upper(),
        apply_random_edits(base_text, 2, 1),
        "One TWO",
        "one\ttwo",
    ]
    texts += [
        "a <b>\n\na <b>\n a <b>\n\n",
        "la " * 12,
        f"{generate_text(40, 1)}\r\n" * 2,
    ]
    sources = [None, "", "Web", "web", "é", "😀", "\uffff"]
    rows = [
        (doc_id, text, sources[doc_id % 7])
        for doc_id, text in enumerate(texts * 2, start=-5)
    ]
    corpus_dir = str(tmp_path_factory.mktemp("awkward"))
    docs = table(spark, "doc_id bigint, text string, source string", rows)
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    return corpus_dir


@pytest.mark.parametrize("corpus", ["sample", "awkward"])
@pytest.mark.parametrize("plan", EXACT_COLUMNS_BY_PLAN)
def test_exact_columns_match_reference_sql(request, spark, plan, corpus):
    corpus_dir, (sql, columns) = (
        request.getfixturevalue(corpus),
        EXACT_COLUMNS_BY_PLAN[plan],
    )
    assert_matches_sql(
        plan(spark, corpus_dir).select("doc_id", *columns), sql, corpus_dir
    )


def test_vector_lsh_has_high_recall_and_no_false_positives(spark, sample, tmp_path):
    # Add three noisy copies of each vector, with similarities on both sides of the threshold.
    embeddings = np.stack(
        pq.read_table(f"{sample}/embeddings.parquet")["embedding"].to_numpy()
    )
    noise = (
        np.random.default_rng(0).standard_normal((4, *embeddings.shape))
        * embeddings.std()
    )
    vectors = np.vstack(embeddings + noise * np.reshape([0, 0.2, 0.4, 0.5], (4, 1, 1)))
    vectors_df = table(
        spark, "vec_id bigint, embedding array<float>", enumerate(vectors.tolist())
    )
    vectors_df.write.parquet(f"{tmp_path}/embeddings.parquet")

    actual = collect_by_id(plans.similar_vectors(spark, str(tmp_path)), "vec_id")
    with database(tmp_path) as connection:
        expected_rows = connection.sql(plans_sql.ALL_VECTOR_LINKS).fetchall()
    edge_counts, components = (
        {row[0]: row[column] for row in expected_rows} for column in (1, 2)
    )
    assert actual.keys() == edge_counts.keys()
    for vec_id, row in actual.items():
        assert (
            row.n_links <= edge_counts[vec_id]
            and components[row.component_id] == components[vec_id]
        )
    assert (
        sum(row.n_links for row in actual.values())
        >= 0.99 * sum(edge_counts.values())
        > 0
    )


def test_corpus_encoding_matches_sentencepiece(spark, sample):
    reference = SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL))
    )
    docs = collect_by_id(plans.read_table(spark, sample, "documents"))
    encoded = collect_by_id(plans.encoded_documents(spark, sample))
    assert encoded.keys() == docs.keys()
    for doc_id, row in encoded.items():
        assert row.round_trip and row.token_ids == reference.encode(
            docs[doc_id].text or ""
        )
