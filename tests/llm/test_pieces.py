"""Test that encoding matches the SentencePiece library and decoding round-trips exactly."""

import os
import random
from itertools import chain, cycle, islice
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, table
from tideload.llm import pieces
from tideload.llm.pieces import PieceCodec

TEXT_FRAGMENTS = [
    "the",
    "ing",
    "tion",
    "a",
    "e",
    " ",
    "   ",
    "\n",
    "é",
    "梦",
    "😀",
    "=",
    "-",
    "<s>",
    "0",
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join)


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def codec(model):
    return PieceCodec(model)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


@settings(max_examples=500)
@given(TEXT_STRATEGY | st.text(st.characters(codec="utf-8", exclude_characters="▁")))
def test_encoding_matches_sentencepiece_and_round_trips(codec, library, text):
    token_ids = codec.encode([text])
    assert token_ids.to_pylist() == [library.encode(text)]
    assert codec.decode(token_ids) == [text]


def test_document_encoding_matches_sentencepiece(codec, library, data_dir):
    texts = pq.read_table(data_dir / "sf0.001/documents.parquet")["text"].to_pylist()
    texts += [" " * 1000, "=" * 1001, texts[0].replace(" ", "")]
    assert codec.encode(texts).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("period", ["international", "a", " ", "ab "])
def test_streams_pieces_with_bounded_lookahead(codec, period):
    consumed_chars = []
    infinite_stream = (consumed_chars.append(char) or char for char in cycle(period))
    emitted_length = sum(
        map(
            len, islice(chain.from_iterable(codec.search.pieces(infinite_stream)), 2000)
        )
    )
    assert len(consumed_chars) - emitted_length <= 4 * codec.search.longest


def test_unigram_model_selects_highest_scoring_path():
    rng, model = random.Random(4), ModelProto()
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    vocabulary = {"".join(rng.choices("ab▁c", k=rng.randint(1, 4))) for _ in range(90)}
    for piece in sorted(vocabulary | {*"ab▁c"}):
        model.pieces.add(piece=piece, score=-rng.randint(1000, 9000) / 1024)
    codec = PieceCodec(model.SerializeToString())
    reference = SentencePieceProcessor(model_proto=model.SerializeToString())

    texts = [
        "".join(rng.choices("aabbcc  ?", k=rng.randrange(200))) for _ in range(200)
    ]
    assert codec.encode(texts).to_pylist() == reference.encode(texts)


def test_edge_case_rows_round_trip(spark, library):
    texts = [*EDGE_CASE_TEXTS, "a ▁ mark", " leading", generate_text(30_000, 1), "one"]
    docs = documents(spark, ((None, text) for text in texts)).withColumn(
        "n_tokens", F.lit("old")
    )
    rows = pieces.decode(pieces.encode(docs, verify=True)).collect()
    assert [row.decoded_text for row in rows] == [text or "" for text in texts]
    assert [library.decode(row.token_ids) for row in rows[2:]] == texts[2:]
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)


def test_decodes_null_control_and_invalid_token_ids(spark):
    token_id_lists = [None, [], [1, 272, 2], [272, None], [272, 32_000], [272, 258]]
    rows = pieces.decode(
        table(spark, "token_ids array<int>", zip(token_id_lists))
    ).collect()
    assert [row.decoded_text for row in rows] == [
        "",
        "",
        "the",
        "the ⁇ ",
        "the ⁇ ",
        "the�",
    ]


def test_empty_input_returns_no_rows(spark):
    assert pieces.decode(pieces.encode(documents(spark, []))).collect() == []
