"""Load public tokenizer files as encoders that map every token to a known byte sequence."""

from __future__ import annotations

import json
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import SparkSession
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tideload.llm.batches import to_lists
from tideload.llm.pieces import SPACE_MARK
from tideload.sources.files import Folder

# Bytes that map to their own code point in a byte-level vocabulary. The rest map to U+0100 onwards.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Pre-tokenization regex that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Latin, Greek and Cyrillic, whose letter and digit categories are stable across Unicode versions.
PLAIN_WORD = re.compile(r"[\x00-\u04ff]{1,64}")

# The last two UTF-8 bytes (or the only byte) of each character a tokenizer may treat as whitespace.
_WHITE_SPACE = (
    c for c in map(chr, range(0x3001)) if c.isspace() or c in ("\u180e", SPACE_MARK)
)
_SPACE_ENDINGS = [int.from_bytes(character.encode()[-2:]) for character in _WHITE_SPACE]

# Per-task size limit for the cache of encoded words. Each word costs its length plus a fixed overhead.
MEMORY_BYTES = 24 << 20
WORD_COST = 32


class ByteTokenizer(ABC):
    """A tokenizer built from its file ``content``, which is the only state serialised to tasks."""

    def __init__(self, content: bytes):
        self.content = content

    def __reduce__(self) -> tuple:
        return type(self), (self.content,)

    @staticmethod
    def load(spark: SparkSession, path: str) -> ByteTokenizer:
        """Load a byte-level BPE ``.json`` file or a SentencePiece model from a local path or URI."""
        uri = path if ":/" in path else f"file:{os.path.abspath(path)}"
        folder, _, name = uri.rpartition("/")
        content = Folder(spark, folder).read(name)
        return (
            ByteLevelBpe(content)
            if name.endswith(".json")
            else SentencePieceTokenizer(content)
        )

    @property
    @abstractmethod
    def token_bytes(self) -> pa.BinaryArray:
        """The bytes of each token, indexed by token id."""

    @property
    @abstractmethod
    def splits_at_words(self) -> bool:
        """Whether splitting a text at each space that follows a non-space preserves its encoding."""

    @abstractmethod
    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        """Encode each text verbatim to token ids, without adding or parsing special tokens."""

    @cached_property
    def token_lengths(self) -> np.ndarray:
        return pc.binary_length(self.token_bytes).to_numpy()

    def spell(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to its concatenated bytes."""
        tokens = pa.ListArray.from_arrays(
            ids.offsets, self.token_bytes.take(ids.values)
        )
        return pc.binary_join(tokens, pa.scalar(b""))


class ByteLevelBpe(ByteTokenizer):
    @cached_property
    def token_bytes(self) -> pa.BinaryArray:
        non_printable = (byte for byte in range(256) if byte not in PRINTABLE_BYTES)
        byte_decoder = dict(enumerate(non_printable, 0x100))
        added_tokens = self._model.get_added_tokens_decoder()

        def decode_token(token_id: int) -> bytes:
            token = self._model.id_to_token(token_id) or ""
            return (
                token.encode()
                if token_id in added_tokens
                else token.translate(byte_decoder).encode("latin-1")
            )

        return pa.array(
            [decode_token(token_id) for token_id in range(self._model.get_vocab_size())]
        )

    @cached_property
    def splits_at_words(self) -> bool:
        pre_tokenizer = self._model.pre_tokenizer
        added_tokens = self._model.get_added_tokens_decoder()
        is_byte_level = isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
        preserves_text = not self._model.normalizer and all(
            token.special for token in added_tokens.values()
        )
        return is_byte_level and pre_tokenizer.use_regex and preserves_text

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        def encode_slow(text: str) -> list[int]:
            return self._model.encode(text, add_special_tokens=False).ids

        encode_fast = self._by_ranks.encode_ordinary if self._by_ranks else encode_slow
        return [
            encode_fast(text) if PLAIN_WORD.fullmatch(text) else encode_slow(text)
            for text in texts
        ]

    @cached_property
    def _by_ranks(self) -> tiktoken.Encoding | None:
        """A faster tiktoken encoder, or None if merging by id could differ from the merge list.

        The two agree when ids increase in merge order and each merged token encodes to itself.
        """
        if not self.splits_at_words:
            return None
        config = json.loads(self.content)["model"]
        model = self._model.model
        merged_tokens = ["".join(pair).replace(" ", "") for pair in config["merges"]]
        merged_ids = [config["vocab"][token] for token in merged_tokens]
        byte_ids = [
            token_id for token, token_id in config["vocab"].items() if len(token) == 1
        ]
        is_reachable = (len(model.tokenize(token)) == 1 for token in merged_tokens)
        if (
            len(byte_ids) != 256
            or merged_ids != sorted(set(merged_ids))
            or not all(is_reachable)
        ):
            return None
        token_bytes = self.token_bytes.to_pylist()
        ranks = {token_bytes[token_id]: token_id for token_id in byte_ids + merged_ids}
        return tiktoken.Encoding(
            "by ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _model(self) -> tokenizers.Tokenizer:
        # Disable tokenizer parallelism by default, since each Spark task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = tokenizers.Tokenizer.from_buffer(self.content)
        if not isinstance(model.decoder, tokenizers.decoders.ByteLevel):
            raise ValueError(
                "the tokenizer is not byte-level, so its tokens have no known bytes"
            )
        model.encode_special_tokens = True
        model.no_truncation()
        model.no_padding()
        return model


class SentencePieceTokenizer(ByteTokenizer):
    @cached_property
    def token_bytes(self) -> pa.BinaryArray:
        def decode_token(token_id: int) -> bytes:
            piece = self._model.id_to_piece(token_id)
            if self._model.is_byte(token_id):
                return bytes([int(piece.strip("<>"), 16)])
            return piece.replace(SPACE_MARK, " ").encode()

        return pa.array(
            [decode_token(token_id) for token_id in range(self._model.vocab_size())]
        )

    @cached_property
    def splits_at_words(self) -> bool:
        model = ModelProto.FromString(self.content)
        normalizer = model.normalizer_spec
        is_bpe = model.trainer_spec.model_type == TrainerSpec.BPE
        spans_words = any(
            SPACE_MARK in entry.piece.lstrip(SPACE_MARK) for entry in model.pieces
        )
        modifies_text = (
            normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
        )
        return is_bpe and not (spans_words or modifies_text)

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        model = ModelProto.FromString(self.content)
        # Keep the dummy prefix only if the model strips the text's own leading space.
        model.normalizer_spec.add_dummy_prefix &= (
            model.normalizer_spec.remove_extra_whitespaces
        )
        return sentencepiece.SentencePieceProcessor(
            model_proto=model.SerializeToString()
        )


class CachingEncoder:
    """Encodes batches of texts with multiple tokenizers, caching the token ids of each word.

    If any tokenizer does not split at word boundaries, texts are encoded whole. The ids are the
    same either way. The cache is cleared whenever it exceeds ``MEMORY_BYTES``.
    """

    def __init__(self, *models: ByteTokenizer):
        self.models = models
        self._forget()

    def encode(self, texts: pa.StringArray) -> list[pa.ListArray]:
        """Return each text's token ids, one array per tokenizer. Texts must not be null or empty."""
        _, offsets, content = texts.buffers()
        text_bounds = word_bounds = np.frombuffer(
            offsets, np.int32, len(texts) + 1, 4 * texts.offset
        )
        if all(model.splits_at_words for model in self.models):
            word_bounds = _word_bounds(
                np.frombuffer(content, np.uint8, text_bounds[-1]), text_bounds
            )
        words = pa.StringArray.from_buffers(
            len(word_bounds) - 1, pa.py_buffer(word_bounds), content
        )
        cache_indices = self._numbers(words)
        word_offsets = np.searchsorted(word_bounds, text_bounds)
        ids_by_word = (cached_ids.take(cache_indices) for cached_ids in self._ids)
        return [
            pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)
            for ids in ids_by_word
        ]

    def _numbers(self, words: pa.StringArray) -> np.ndarray:
        """Return each word's cache index, encoding and caching any new words."""
        if self._bytes > MEMORY_BYTES:
            self._forget()
        dict_array = words.dictionary_encode()
        cache = self._known
        prev_size = len(self._known)
        distinct_words = dict_array.dictionary.to_numpy(zero_copy_only=False)
        cache_indices = np.array(
            [cache.setdefault(word, len(cache)) for word in distinct_words], np.int32
        )
        new_words = distinct_words[cache_indices >= prev_size].tolist()
        if new_words:
            self._bytes += sum(map(len, new_words)) + WORD_COST * len(new_words)
            encoded = (_to_list_array(model.encode(new_words)) for model in self.models)
            self._ids = [pa.concat_arrays(arrays) for arrays in zip(self._ids, encoded)]
        return cache_indices[dict_array.indices.to_numpy()]

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids, self._bytes = [_to_list_array([]) for _ in self.models], 0


def _word_bounds(content: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the text boundaries and of each space not preceded by whitespace."""
    start = text_bounds[0] + 2
    spaces = np.flatnonzero(content[start:] == ord(" ")) + start
    low_byte = content[spaces - 1].astype(np.int32)
    high_byte = content[spaces - 2].astype(np.int32)
    suffixes = np.where(low_byte < 0x80, low_byte, high_byte << 8 | low_byte)
    is_bound = np.zeros(len(content) + 1, bool)
    is_bound[spaces[~np.isin(suffixes, _SPACE_ENDINGS, kind="table")]] = is_bound[
        text_bounds
    ] = True
    return np.flatnonzero(is_bound).astype(np.int32)


def _to_list_array(ids: list[list[int]]) -> pa.ListArray:
    lengths = np.fromiter(map(len, ids), np.int64, len(ids))
    return to_lists(
        np.fromiter(chain.from_iterable(ids), np.int32, lengths.sum()), lengths
    )
