"""Test token alignment against a linear scan of full texts encoded by the tokenizer libraries."""

import hashlib
import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer

from tests.comparing import collect_row_counts
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from tideload.llm import alignment, plans, tokenizer_files
from tideload.llm.pieces import tokenizer_path
from tideload.llm.tokenizer_files import (
    ByteLevelBpe,
    CachingEncoder,
    SentencePieceTokenizer,
)

# Synthetic fragments covering control tokens, every kind of whitespace, and text without spaces.
TEXT_FRAGMENTS = [
    "a",
    "é",
    "I",
    "'s",
    "'",
    "12",
    "!",
    "Ж",
    "日本語",
    "😀",
    "\x00",
    "�",
    "<s>",
    "<0x41>",
]
TEXT_FRAGMENTS += [
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "　",
    "<|endoftext|>",
    "à",
]
RANDOM_TEXTS = [
    "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=seed % 30 + 1))
    for seed in range(400)
]


def get_tokenizer_paths() -> list[str]:
    return [tokenizer_path(name) for name in plans.ALIGNED_TOKENIZERS]


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    tokenizer_a = Tokenizer.from_file(get_tokenizer_paths()[0])
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=get_tokenizer_paths()[1])


def compute_reference_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    if not text or "▁" in text:
        return []
    tokenizer_a, tokenizer_b = libraries()
    encoded = tokenizer_a.encode(" " + text, add_special_tokens=False)
    ids_b = tokenizer_b.encode(text)
    ids_a = encoded.ids
    pieces_b = (piece.replace("▁", " ") for piece in tokenizer_b.id_to_piece(ids_b))
    byte_lengths = (
        1 if tokenizer_b.is_byte(token) else len(piece.encode())
        for token, piece in zip(ids_b, pieces_b)
    )
    ends_b = {
        end: count for count, end in enumerate(accumulate(byte_lengths, initial=0))
    }
    ends_a = enumerate(accumulate(map(len, encoded.tokens), initial=0))
    boundaries = [(count, ends_b[end]) for count, end in ends_a if end in ends_b]
    return [(ids_a[a0:a1], ids_b[b0:b1]) for (a0, b0), (a1, b1) in pairwise(boundaries)]


@pytest.mark.parametrize("density", [0.02, 0.3, 1.0])
def test_shared_boundaries_match_set_intersection(density):
    rng = np.random.default_rng(7)
    for size in [*range(1, 40), 5000]:
        text_offsets = np.unique([0, *rng.integers(0, size, 3), size])
        a, b = (
            np.union1d(text_offsets, np.flatnonzero(rng.random(size) < density))
            for _ in "ab"
        )
        bounds = np.searchsorted(a, np.r_[0, text_offsets])
        cuts_a, cuts_b = alignment.find_shared_boundaries(a, b, bounds[:-1], bounds[1:])
        assert (
            a[cuts_a].tolist()
            == b[cuts_b].tolist()
            == np.intersect1d(a, b)[1:].tolist()
        )


@pytest.mark.parametrize("memory", [0, tokenizer_files.MEMORY_BYTES])
def test_cached_word_encoding_matches_full_text_encoding(monkeypatch, memory):
    monkeypatch.setattr(tokenizer_files, "MEMORY_BYTES", memory)
    model_bytes, (tokenizer_a, tokenizer_b) = [
        Path(path).read_bytes() for path in get_tokenizer_paths()
    ], libraries()
    encoder = CachingEncoder(
        ByteLevelBpe(model_bytes[0]), SentencePieceTokenizer(model_bytes[1])
    )
    texts = RANDOM_TEXTS + [f"a{chr(code)}1 {chr(code)} x" for code in range(0x600)]
    for start in (0, 300):
        ids_a, ids_b = encoder.encode(pa.array([" " + text for text in texts])[start:])
        assert ids_a.to_pylist() == [
            tokenizer_a.encode(" " + text).ids for text in texts[start:]
        ]
        assert ids_b.to_pylist() == tokenizer_b.encode(texts[start:])


def test_whitespace_normalising_model_encodes_full_texts():
    model = ModelProto.FromString(Path(get_tokenizer_paths()[1]).read_bytes())
    model.normalizer_spec.remove_extra_whitespaces = True
    model_bytes = model.SerializeToString()
    (ids,) = CachingEncoder(SentencePieceTokenizer(model_bytes)).encode(
        pa.array([" " + text for text in RANDOM_TEXTS])
    )
    assert ids.to_pylist() == SentencePieceProcessor(model_proto=model_bytes).encode(
        RANDOM_TEXTS
    )


def test_align_tokens_matches_reference_groups_and_preserves_extra_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "a▁b", *RANDOM_TEXTS[:50]]
    docs = documents(spark, enumerate(texts)).union(
        spark.sql("SELECT -1L, string(X'61FF')")
    )
    aligned_df = alignment.align_tokens(
        docs.selectExpr("*", "7 AS input", "0 AS IDS_A"), *get_tokenizer_paths()
    )
    assert aligned_df.columns == [
        "doc_id",
        "text",
        "input",
        "ids_a",
        "ids_b",
        "cuts_a",
        "cuts_b",
    ]
    for doc_id, row in collect_by_id(aligned_df.drop("text")).items():
        spans = pairwise([(0, 0), *zip(row.cuts_a, row.cuts_b)])
        groups = [(row.ids_a[a0:a1], row.ids_b[b0:b1]) for (a0, b0), (a1, b1) in spans]
        assert groups == (
            compute_reference_groups(texts[doc_id]) if doc_id >= 0 else []
        )
        assert len(row.ids_b) == sum(len(ids) for _, ids in groups)


def test_unseen_links_score_zero(spark):
    counts_df = alignment.count_links(
        spark.sql(f"SELECT array(5L, 5L, {(9 << 32) + 5}L) AS links")
    )
    assert collect_row_counts(counts_df) == {(0, 5, 2, True): 1, (9, 5, 1, False): 1}
    links_df = spark.sql(f"VALUES array(5L, 6L, {(9 << 32) + 5}L), NULL").toDF("links")
    scored_df = alignment.score_links(links_df, counts_df)
    assert collect_row_counts(scored_df.drop("links")) == {(3, 1, 3): 1, (0, 0, 0): 1}


@pytest.mark.parametrize("corpus", ["sample", "tokenless", "empty"])
def test_aligned_documents_match_reference(spark, data_dir, tmp_path, corpus):
    sample = pq.read_table(data_dir / "sf0.001/documents.parquet")["text"].to_pylist()
    sample += [*EDGE_CASE_TEXTS, *RANDOM_TEXTS, "a▁b", generate_text(150_000, "long")]
    texts = {"sample": sample, "tokenless": [None, ""], "empty": []}[corpus]
    rows = [*enumerate(texts), *enumerate(texts[:5])]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    doc_groups = [(doc_id, compute_reference_groups(text)) for doc_id, text in rows]
    counts = Counter((a[-1], b[-1]) for _, groups in doc_groups for a, b in groups)
    max_counts = {b: count for (_, b), count in reversed(counts.most_common())}

    def compute_metrics(groups: list) -> tuple:
        links = [(counts[a[-1], b[-1]], max_counts[b[-1]]) for a, b in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        return (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(count == max_count for count, max_count in links),
            sum(count for count, _ in links),
            serialized and hashlib.sha256(serialized.encode()).hexdigest(),
        )

    expected = Counter(
        (doc_id, *compute_metrics(groups)) for doc_id, groups in doc_groups
    )
    assert collect_row_counts(plans.aligned_documents(spark, str(tmp_path))) == expected
