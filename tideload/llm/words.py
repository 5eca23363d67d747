"""Vectorized word tokenization and hashing over text batches, without creating Python strings."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideload.llm.arrays import mix64, factorize, get_segment_positions, hash_spans
from tideload.llm.rows import extend

# Word delimiters. A word is a maximal run of non-whitespace characters.
WHITESPACE = " \t\n\v\f\r"
# Appended to every text so that an 8-byte read within a word never crosses into the next text.
PADDING = "\n" * 8
LOW_BYTE_MASKS = np.array([(1 << 8 * length) - 1 for length in range(9)], np.uint64)


class WordBatch:
    """A batch of texts tokenized into words, stored as flat arrays. Null texts have no words.

    Word ``i`` is ``content[starts[i]:ends[i]]``. Text ``t`` starts at byte ``offsets[t]`` and has
    ``counts[t]`` words, with indices in ``[bounds[t], bounds[t + 1])``.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        texts = texts.cast(pa.string()).fill_null("")
        texts = pc.ascii_lower(texts) if fold_case else texts
        _, offsets, content = pc.binary_join_element_wise(texts, PADDING, "").buffers()
        self.offsets = np.frombuffer(offsets, np.int32, len(texts) + 1).astype(np.int64)
        self.content = np.frombuffer(content, np.uint8, self.offsets[-1])
        is_space = (self.content == ord(" ")) | (
            self.content - ord("\t") <= ord("\r") - ord("\t")
        )
        word_boundaries = np.flatnonzero(np.diff(is_space, prepend=True))
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes regardless of length."""
        blocks = np.ndarray(len(self.content) - 7, "<u8", self.content, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(blocks[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])

        long_idx = np.flatnonzero(lengths > 8)
        n_extra = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_extra)
        offsets = 8 * get_segment_positions(n_extra) + 8
        block_lengths = np.minimum(lengths[word_idx] - offsets, 8)
        extra_blocks = (
            blocks[self.starts[word_idx] + offsets] & LOW_BYTE_MASKS[block_lengths]
        )
        np.add.at(hashes, word_idx, mix64(extra_blocks ^ mix64(offsets)))
        return mix64(hashes + lengths.view(np.uint64))

    def count_per_text(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words in each text, given a boolean mask or an index array."""
        return np.bincount(self.text_of[selection], minlength=len(self.counts))

    @cached_property
    def byte_counts(self) -> np.ndarray:
        """A histogram of the 256 byte values for each text."""
        spans = zip(self.offsets[:-1], self.offsets[1:] - len(PADDING))
        return np.stack(
            [
                np.bincount(self.content[start:end], minlength=256)
                for start, end in spans
            ]
        )

    def occurrences(self, characters: str) -> np.ndarray:
        """Count the total occurrences of the given ASCII characters in each text."""
        return self.byte_counts[:, list(characters.encode("ascii"))].sum(axis=1)

    def characters(self) -> np.ndarray:
        """Count the non-whitespace code points in each text."""
        continuation_bytes = self.byte_counts[:, 0x80:0xC0].sum(axis=1)
        return (
            self.byte_counts.sum(axis=1)
            - continuation_bytes
            - self.occurrences(WHITESPACE)
        )

    def repeated(self, n: int) -> np.ndarray:
        """Count the words in each text that are covered by an n-gram repeated in that text."""
        ngram_counts = np.maximum(self.counts - n + 1, 0)
        starts = np.repeat(self.bounds[:-1], ngram_counts) + get_segment_positions(
            ngram_counts
        )
        text_ids = self.text_of[starts].view(np.uint64)
        _, ngram_ids = factorize(hash_spans(self.hashes, starts, starts + n) + text_ids)
        starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
        covered = np.zeros(len(self.starts), bool)
        for offset in range(n):
            covered[starts + offset] = True
        return self.count_per_text(covered)


def with_word_count(
    docs: DataFrame, output_col: str = "n_words", text_col: str = "text"
) -> DataFrame:
    """Add a column with the word count of each text, or 0 if the text is null."""
    count = F.zeroifnull(
        F.regexp_count(F.col(text_col).cast("string"), F.lit(f"[^{WHITESPACE}]+"))
    )
    return extend(docs, {output_col: count.cast("bigint")}, lambda df: df, [output_col])
