"""NumPy utilities for hashing and for finding runs of equal values."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.view(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_spans(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent rolling hash of each span ``hashes[start:end]``."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.full(len(hashes), GOLDEN_RATIO_64).cumprod(), out=prefix_sums[1:]
    )
    inverse_powers = np.full(len(hashes), GOLDEN_RATIO_64_INVERSE).cumprod()
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and rows that differ from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the end of the last run."""
    return np.append(np.flatnonzero(flag_run_starts(*columns)), len(columns[0]))


def get_segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based positions within consecutive segments of the given lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each input value's index into them."""
    order = np.argsort(values)
    sorted_values = values[order]
    is_run_start = flag_run_starts(sorted_values)
    codes = np.empty(len(values), np.int32)
    codes[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return sorted_values[is_run_start], codes


def coalesce_matrices(
    matrices: Iterable[np.ndarray], target_size: int
) -> Iterator[np.ndarray]:
    """Concatenate consecutive matrices into chunks of about ``target_size`` columns (entries)."""
    buffer, n_columns = [], 0
    for matrix in matrices:
        buffer.append(matrix)
        n_columns += matrix.shape[1]
        if n_columns >= target_size:
            chunk = np.hstack(buffer)
            buffer = []
            n_columns = 0
            yield chunk
    if n_columns:
        yield np.hstack(buffer)


def compute_hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise Hamming distances between the rows of two matrices of 64-bit words."""
    distances = np.zeros((len(left), len(right)), np.int32)
    for left_words, right_words in zip(left.view(np.uint64).T, right.view(np.uint64).T):
        distances += np.bitwise_count(left_words[:, None] ^ right_words)
    return distances
