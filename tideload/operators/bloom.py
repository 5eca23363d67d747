"""A blocked Bloom filter over join keys, built and probed with native column expressions.

All bits of a key lie in one 64-bit word (Putze, Sanders and Singler, 2007). Building the filter is
therefore a ``bit_or`` grouped by word, and probing it is one array lookup in a broadcast join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_BITS = 64
BLOCK_WORDS = 128
# The false positive rate is about 1 in 200 at 16 bits per key, and 1 in 6 at 4 bits per key.
MAX_BITS_PER_KEY = 16
MIN_BITS_PER_KEY = 4


@dataclass(frozen=True)
class BloomFilterSpec:
    """Filter parameters: key ``columns``, size in ``words`` and bits set per key (``probes``)."""

    columns: tuple[str, ...]
    words: int
    probes: int

    @classmethod
    def within(
        cls, columns: Sequence[str], num_keys: int, max_bytes: int
    ) -> BloomFilterSpec | None:
        """Size a filter to fit ``max_bytes``; return None if its false positive rate is too high."""
        block_bits = BLOCK_WORDS * WORD_BITS
        num_keys = max(num_keys, 1)
        num_blocks = min(
            -(-num_keys * MAX_BITS_PER_KEY // block_bits), 8 * max_bytes // block_bits
        )
        bits_per_key = min(num_blocks * block_bits // num_keys, MAX_BITS_PER_KEY)
        if bits_per_key < MIN_BITS_PER_KEY:
            return None
        return cls(tuple(columns), num_blocks * BLOCK_WORDS, bits_per_key // 3 + 1)

    @property
    def word(self) -> str:
        """SQL expression for the index of the word that a row's key hashes to."""
        return f"pmod({self._hash}, {self.words}L)"

    @property
    def mask(self) -> str:
        """SQL expression for a key's bitmask within its word."""
        second_hash = f"xxhash64({self._hash})"
        positions = (
            f"int(shiftright({second_hash}, {6 * i}) & 63)" for i in range(self.probes)
        )
        return (
            "("
            + " | ".join(f"shiftleft(1L, {position})" for position in positions)
            + ")"
        )

    def blocks(self, keys: DataFrame) -> DataFrame:
        """Build the filter as rows of ``BLOCK_WORDS`` words. ``keys`` may contain duplicates."""
        zero_words = keys.sparkSession.range(self.words).selectExpr(
            "id AS word", "0L AS bits"
        )
        return (
            zero_words.union(keys.selectExpr(self.word, self.mask))
            .groupBy("word")
            .agg(F.bit_or("bits").alias("bits"))
            .groupBy(F.expr(f"word DIV {BLOCK_WORDS} AS _block"))
            .agg(F.expr("sort_array(collect_list(struct(word, bits))).bits AS _words"))
        )

    @property
    def _hash(self) -> str:
        return f"xxhash64({', '.join(f'`{name}`' for name in self.columns)})"


@dataclass(frozen=True)
class BloomFilter:
    """Materialized filter ``blocks`` and their spec (``shape``). Probing needs no shuffle."""

    shape: BloomFilterSpec
    blocks: DataFrame

    def probe(self, df: DataFrame, how: str) -> DataFrame:
        """Return possible matches for ``left_semi``, or definite non-matches for ``left_anti``."""
        word_idx, mask = self.shape.word, self.shape.mask
        word_bits = f"_words[int({word_idx} % {BLOCK_WORDS})]"
        might_contain = (
            f"_block = {word_idx} DIV {BLOCK_WORDS} AND (~{word_bits} & {mask}) = 0"
        )
        return df.join(F.broadcast(self.blocks), F.expr(might_contain), how)
