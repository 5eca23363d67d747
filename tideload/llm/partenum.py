"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): similar sets always share a signature.

Set sizes are bucketed into bands. Two sets whose Jaccard similarity meets the threshold differ in
at most ``k`` shingles, where ``k`` is determined by the band of the smaller set. That band
partitions the hash domain into more than ``k / (ERRORS + 1)`` parts, so in at least one part the
sets differ in at most ``ERRORS`` shingles. Each part has ``SUBPARTS`` subparts, and every subset
that omits ``ERRORS`` of them yields a signature: a hash of the set's shingles in that subset. At
least one of those subsets contains no differing shingles.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import combinations
from typing import NamedTuple

import numpy as np

from tideload.llm.arrays import mix64, get_segment_positions
from tideload.llm.shingles import ShingleSets

SUBPARTS = 3
ERRORS = 1
SUBSETS = tuple(combinations(range(SUBPARTS), SUBPARTS - ERRORS))
# Using more parts than the guarantee requires lets most sets drop their least selective signatures.
PART_COUNT_FACTOR = 1.25
PROBED_PARTS = 8
NARROWEST_BAND = Fraction(9, 10)
MAX_SET_SIZE = 1 << 31


class Signatures(NamedTuple):
    """Signature values and their set indices; a few per set are flagged as probes."""

    values: np.ndarray
    owners: np.ndarray
    is_probe: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a given Jaccard threshold.

    A signature that covers no shingles, or only ``common`` ones, would match many unrelated sets.
    These are omitted whenever every similar set must share one of the remaining signatures, given
    the maximum allowed difference. The guarantee therefore holds for any list of common shingles.
    """

    threshold: Fraction
    common: np.ndarray

    @property
    def signatures_per_shingle(self) -> float:
        """Approximate number of signatures per shingle for a large set."""
        return (
            2
            * PART_COUNT_FACTOR
            * len(SUBSETS)
            / (ERRORS + 1)
            * float(1 / self.threshold - 1)
        )

    def is_rare(self, sets: ShingleSets) -> np.ndarray:
        """Return a mask of the shingles that are definitely not in ``common``."""
        return ~self._common_slots[
            (sets.hashes % len(self._common_slots)).view(np.int64)
        ]

    def signatures(self, sets: ShingleSets) -> Signatures:
        """Compute each set's signatures in its own band and that of its smallest possible match."""
        numerator, denominator = self.threshold.as_integer_ratio()
        own_band = np.searchsorted(self._band_tops, sets.sizes)
        lower_band = np.searchsorted(
            self._band_tops, -(-sets.sizes * numerator // denominator)
        )
        is_rare = self.is_rare(sets)
        band_signatures = (
            self._in_band(
                sets,
                is_rare,
                own_band,
                sets.sizes * denominator // numerator,
                sets.sizes > 0,
            ),
            self._in_band(
                sets,
                is_rare,
                lower_band,
                self._band_tops[lower_band],
                lower_band < own_band,
            ),
        )
        return Signatures(
            *map(
                np.concatenate,
                zip(*(chunk for band in band_signatures for chunk in band)),
            )
        )

    def _in_band(
        self,
        sets: ShingleSets,
        is_rare: np.ndarray,
        band: np.ndarray,
        max_match_size: np.ndarray,
        is_selected: np.ndarray,
    ) -> list[Signatures]:
        """Compute each selected set's signatures in its ``band``, with one list entry per subset."""
        numerator, denominator = self.threshold.as_integer_ratio()
        band_max_distance = (
            self._band_tops[band] * (denominator - numerator) // numerator
        )
        part_counts = (
            np.ceil(PART_COUNT_FACTOR * (band_max_distance + 1) / (ERRORS + 1)).astype(
                np.int64
            )
            + 1
        )
        part_offsets = np.cumsum(part_counts) - part_counts
        set_indices = np.repeat(np.arange(len(part_counts)), part_counts)

        subpart = (sets.hashes >> 32).view(np.int64) * np.repeat(
            part_counts * SUBPARTS, sets.sizes
        ) >> 32
        subpart += np.repeat(part_offsets * SUBPARTS, sets.sizes)
        subpart_hashes = np.zeros((len(set_indices), SUBPARTS), np.uint64)
        np.add.at(subpart_hashes.reshape(-1), subpart, sets.hashes)
        has_rare = np.zeros((len(set_indices), SUBPARTS), np.int8)
        has_rare.reshape(-1)[subpart[is_rare]] = 1

        min_edits_to_miss = np.minimum(sum(has_rare.T), ERRORS + 1)
        max_distance = (
            (sets.sizes + max_match_size)
            * (denominator - numerator)
            // (denominator + numerator)
        )
        needs_all = (
            np.add.reduceat(min_edits_to_miss, part_offsets, dtype=np.int64)
            <= max_distance
        )
        needs_all = needs_all[set_indices]
        is_selected = is_selected[set_indices]
        part = get_segment_positions(part_counts)
        salt = ((band[set_indices] << 40) + part) * len(SUBSETS)

        signatures = []
        for subset_index, subset in enumerate(SUBSETS):
            subset_hash = sum(subpart_hashes[:, column] for column in subset)
            emit_mask = is_selected & (
                needs_all | (sum(has_rare[:, column] for column in subset) > 0)
            )
            values = mix64(subset_hash + (salt + subset_index).view(np.uint64)).view(
                np.int64
            )
            is_probe = (part < PROBED_PARTS) & (subset_hash != 0) & (subset_index == 0)
            signatures.append(
                Signatures(
                    values[emit_mask], set_indices[emit_mask], is_probe[emit_mask]
                )
            )
        return signatures

    @cached_property
    def _band_tops(self) -> np.ndarray:
        """Maximum set size of each band. Similar sets fall in the same or adjacent bands."""
        upper_bounds = [0]
        while upper_bounds[-1] < MAX_SET_SIZE:
            upper_bounds.append(
                int((upper_bounds[-1] + 1) / min(self.threshold, NARROWEST_BAND))
            )
        return np.array(upper_bounds)

    @cached_property
    def _common_slots(self) -> np.ndarray:
        slots = np.zeros(16 << len(self.common).bit_length(), bool)
        slots[self.common.view(np.uint64) % len(slots)] = True
        return slots
