"""Word shingle sets for a batch of texts, with exact intersection sizes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from tideload.llm.arrays import (
    factorize,
    get_segment_positions,
    flag_run_starts,
    hash_spans,
)
from tideload.llm.words import WordBatch

SKETCH_BITS = 1024
MATRIX_CELLS = 1 << 21


class ShingleSets:
    """Each text's distinct ``width``-word shingles, ASCII-lowercased and stored as 64-bit hashes.

    A text with fewer than ``width`` words yields a single shingle, and one with no words yields
    none. ``hashes`` holds the concatenated sets, and ``owners`` the text index of each hash.
    """

    def __init__(self, texts: pa.Array, width: int):
        words = WordBatch(texts, fold_case=True)
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        starts = np.repeat(words.bounds[:-1], counts) + get_segment_positions(counts)
        ends = starts + np.repeat(np.minimum(words.counts, width), counts)
        hashes = hash_spans(words.hashes, starts, ends)
        for set_hashes in np.split(hashes, np.cumsum(counts)[:-1]):
            set_hashes.sort()
        set_indices = np.repeat(np.arange(len(texts)), counts)
        distinct_mask = flag_run_starts(hashes, set_indices)
        self.hashes = hashes[distinct_mask]
        self.owners = set_indices[distinct_mask]
        self.sizes = np.bincount(self.owners, minlength=len(texts))

    def digests(self) -> list[bytes | None]:
        """Return a 128-bit digest of each set, or None for an empty set."""
        sets = np.split(self.hashes, np.cumsum(self.sizes)[:-1])
        return [
            xxhash.xxh3_128_digest(set_hashes) if len(set_hashes) else None
            for set_hashes in sets
        ]

    def sketches(self) -> np.ndarray:
        """Return a parity bitmap per set, in which each shingle flips one bit.

        The Hamming distance of two bitmaps is a lower bound on the number of differing shingles.
        """
        bits = self.owners * SKETCH_BITS + (self.hashes % SKETCH_BITS).view(np.int64)
        flips = np.bincount(bits, minlength=len(self.sizes) * SKETCH_BITS)
        return (
            np.packbits(flips.astype(np.uint8) & 1)
            .view(np.int64)
            .reshape(len(self.sizes), -1)
        )

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Count the shingles each ``left`` set shares with each ``right`` set other than itself."""
        _, shingle_ids = factorize(self.hashes)
        is_shared = np.bincount(shingle_ids) > 1
        shared_mask = is_shared[shingle_ids]
        columns = (np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]]
        set_indices = self.owners[shared_mask]

        overlaps = np.zeros((len(left), len(right)), np.int64)
        n_shared = int(is_shared.sum())
        block_size = max(1, MATRIX_CELLS // len(self.sizes))
        for start in range(0, n_shared, block_size):
            in_block = (columns >= start) & (columns < start + block_size)
            incidence = np.zeros(
                (len(self.sizes), min(block_size, n_shared - start)), np.float32
            )
            incidence[set_indices[in_block], columns[in_block] - start] = 1
            overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
        return overlaps
