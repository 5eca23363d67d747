"""Encoding texts as SentencePiece ids, and decoding them again."""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tideload.llm.batches import Columns, to_lists, with_computed_columns
from tideload.llm.rows import sanitize_utf8
from tideload.llm.viterbi import LazyDict, StreamingViterbi

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
FIRST_SPACE = re.compile(" (?<!  )")
MAX_CACHED_CHARACTERS = 1 << 21

PieceType = ModelProto.SentencePiece
ENCODED_SCHEMA = pa.schema({"token_ids": pa.list_(pa.int32()), "n_tokens": pa.int64()})
VERIFIED_SCHEMA = ENCODED_SCHEMA.append(pa.field("round_trip", pa.bool_()))
DECODED_SCHEMA = pa.schema({"decoded_text": pa.string()})


def tokenizer_path(name: str) -> str:
    """The path of a file in the folder that the environment variable TOKENIZER_DIR names."""
    if not os.environ.get("TOKENIZER_DIR"):
        raise ValueError(
            f"give the path of {name}, or name its folder in TOKENIZER_DIR"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode(
    docs: DataFrame,
    model_file: str | None = None,
    text: str = "text",
    verify: bool = False,
) -> DataFrame:
    """Append ``token_ids`` and ``n_tokens``; to ``verify``, also whether they decode to the text.

    ``model_file`` is a BPE or unigram model on the submitting machine, by default the one in the
    folder ``TOKENIZER_DIR``. The ids are those of the SentencePiece library, without start and end
    ids, except that a literal ``▁`` is spelt in bytes instead of turning into a space. Control
    strings in a text are ordinary text. Between unigram paths that tie, the longer last piece wins.

    A null text is encoded as an empty one, with no ids, and texts of any length are encoded whole.
    Each row is encoded alone, without a shuffle, so repeated rows stay repeated and ids do not
    matter. Input columns named like added ones are replaced. No rows give no rows.
    """
    model = _read_model(model_file)
    known = WordCache()

    def compute(texts: pa.Array) -> Columns:
        codec = _load(model)
        originals = texts.fill_null("").to_pylist()
        ids = codec.encode(originals, known)
        checked = (
            [list(map(str.__eq__, originals, codec.decode(ids)))] if verify else []
        )
        return ids, ids.value_lengths(), *checked

    return with_computed_columns(
        docs,
        sanitize_utf8(F.col(text)),
        compute,
        VERIFIED_SCHEMA if verify else ENCODED_SCHEMA,
    )


def decode(
    rows: DataFrame, model_file: str | None = None, ids: str = "token_ids"
) -> DataFrame:
    """Append the ``decoded_text`` of each list of ids, replacing any column of that name.

    A null or empty list gives an empty text, and control ids add nothing. An id that is null or
    outside the vocabulary reads as the unknown piece, and bytes that are not UTF-8 as U+FFFD.
    """
    model = _read_model(model_file)
    lists = F.col(ids).cast("array<bigint>")
    return with_computed_columns(
        rows, lists, lambda batch: [_load(model).decode(batch)], DECODED_SCHEMA
    )


class PieceCodec:
    """One serialised model, ready for use in a task."""

    def __init__(self, serialised: bytes):
        model = ModelProto.FromString(serialised)
        trainer = model.trainer_spec
        rules = model.normalizer_spec
        if trainer.model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM):
            raise ValueError("only BPE and unigram models are supported")
        kinds = {piece.type for piece in model.pieces}
        if (
            kinds & {PieceType.USER_DEFINED, PieceType.UNUSED}
            or trainer.treat_whitespace_as_suffix
        ):
            raise ValueError(
                "user-defined or unused pieces and suffixed spaces are not supported"
            )

        self.ids = LazyDict(self._spell)
        self.byte_ids = {}
        scores = {}
        surfaces = []
        for number, piece in enumerate(model.pieces):
            packed = array("i", [number]).tobytes()
            text = sys.intern(piece.piece.replace(SPACE_MARK, " "))
            if piece.type == PieceType.NORMAL:
                self.ids[text], scores[text] = packed, piece.score
                surfaces.append(text.encode())
            elif piece.type == PieceType.BYTE:
                surfaces.append(bytes([int(text.strip("<>"), 16)]))
                self.byte_ids[surfaces[-1][0]] = packed
            else:
                surfaces.append(
                    trainer.unk_surface.encode()
                    if piece.type == PieceType.UNKNOWN
                    else b""
                )
        self.surfaces = pa.array(surfaces, pa.binary())
        self.unknown_id = trainer.unk_id
        self.search = StreamingViterbi(scores, trainer.model_type == TrainerSpec.BPE)

        self.prefix = " " if rules.add_dummy_prefix else ""
        rewrites = rules.precompiled_charsmap or rules.remove_extra_whitespaces
        self.normaliser = (
            SentencePieceProcessor(model_proto=serialised) if rewrites else None
        )
        # Unless a piece runs on into the next word, all paths meet before every word.
        self.by_word = not any(" " in piece.lstrip(" ") for piece in scores)

    def encode(self, texts: list[str], known: WordCache | None = None) -> pa.ListArray:
        known = WordCache() if known is None else known
        known.search = self._search
        encoded = [self._encode(self._normalise(text), known) for text in texts]
        return to_lists(
            np.concatenate(encoded), np.array([len(ids) for ids in encoded])
        )

    def decode(self, lists: pa.ListArray) -> list[str]:
        ids = lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        ends = lists.value_lengths().fill_null(0).to_numpy().cumsum()
        surfaces = pa.ListArray.from_arrays(np.r_[0, ends], self.surfaces.take(ids))
        texts = pc.binary_join(surfaces, b"").to_pylist()
        return [
            text.decode(errors="replace").removeprefix(self.prefix) for text in texts
        ]

    def _normalise(self, text: str) -> str:
        if self.normaliser is not None:
            return self.normaliser.normalize(text).replace(SPACE_MARK, " ")
        return text and self.prefix + text

    def _encode(self, text: str, known: WordCache) -> np.ndarray:
        words = [text]
        if self.by_word:
            words = FIRST_SPACE.split(text) if "  " in text else text.split(" ")
        packed = self._search(words[0], "") + b"".join(
            map(known.__getitem__, words[1:])
        )
        ids = np.frombuffer(packed, np.int32)
        if self.byte_ids:
            return ids
        return ids[(ids != self.unknown_id) | (np.diff(ids, prepend=-1) != 0)]

    def _search(self, word: str, before: str = " ") -> bytes:
        path = chain.from_iterable(self.search.pieces(before + word))
        return b"".join(map(self.ids.__getitem__, path))

    def _spell(self, character: str) -> bytes:
        if not self.byte_ids:
            return array("i", [self.unknown_id]).tobytes()
        return b"".join(self.byte_ids[byte] for byte in character.encode())


class WordCache(dict):
    """The ids of the words that one task has searched. It starts afresh when it grows too large."""

    search: Callable[[str], bytes]
    characters = 0

    def __missing__(self, word: str) -> bytes:
        if self.characters > MAX_CACHED_CHARACTERS:
            self.clear()
            self.characters = 0
        self.characters += len(word)
        self[word] = ids = self.search(word)
        return ids


@lru_cache(maxsize=1)
def _load(serialised: bytes) -> PieceCodec:
    return PieceCodec(serialised)


def _read_model(model_file: str | None) -> bytes:
    return Path(model_file or tokenizer_path(DEFAULT_MODEL)).read_bytes()
