"""Streaming Viterbi segmentation of text into the pieces of a SentencePiece vocabulary.

For each position, the search stores the last piece of the best path ending there. Only positions
where an incomplete piece could have started remain active, so their number is bounded by the
maximum piece length. Once all their backpointers converge on one boundary, the path up to that
boundary is final, so its pieces are emitted and dropped from the buffer.

For a unigram model, the best path has the highest total score. BPE scores are merge priorities,
so summing them would produce different ids from those the model was trained on. However, a path
is the BPE result if and only if each adjacent pair of pieces is the BPE encoding of their combined
text. For BPE the search allows only those transitions, so exactly one path reaches each position.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial

# A unigram model scores an unknown character this far below its lowest-scoring piece.
UNKNOWN_PENALTY = 10.0
MAX_CACHED_STEPS = 1 << 19
UNREACHABLE_SCORE = -math.inf


class LazyDict(dict):
    """A dict that computes and caches missing values on first access."""

    __slots__ = ("work_out",)

    def __init__(self, factory: Callable[[str], object]):
        self.work_out = factory

    def __missing__(self, key: str):
        self[key] = value = self.work_out(key)
        return value


class PrefixState(LazyDict):
    """Automaton state for the longest suffix of the stream that is a prefix of some piece.

    Maps each character to the next state. ``endings`` lists the pieces that end here, longest first,
    each with its negated length and a lookup of whether BPE allows it after a given piece.
    """

    __slots__ = ("length", "endings")


class StreamingViterbi:
    """Viterbi search over pieces with the given ``scores``. An unknown character is its own piece."""

    def __init__(self, scores: Mapping[str, float], is_bpe: bool):
        self.scores, self.is_bpe = scores, is_bpe
        self.longest = max(map(len, scores))
        self.unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._beginnings = {
            piece[:end] for piece in scores for end in range(len(piece) + 1)
        }
        self._begun, self._merges = LazyDict(self._begin), LazyDict(self._merge_alone)
        self._admitted = LazyDict(lambda piece: LazyDict(partial(self._admits, piece)))
        self._steps = 0

    def pieces(self, characters: Iterable[str]) -> Iterator[list[str]]:
        """Yield the best path's pieces in batches, shortly after all active paths converge on them."""
        state = self._begun[""]
        is_bpe = self.is_bpe
        until_flush = self.longest
        # Index 0 of the window is the last committed boundary.
        window, path_scores = [""], [0.0]
        for character in characters:
            state = state[character]
            if is_bpe:
                for best_piece, offset, allowed_after in state.endings:
                    if allowed_after[window[offset]]:
                        break
                else:
                    best_piece = character
            else:
                best_piece, score = self._best_scored(state, character, path_scores)
                path_scores.append(score)
            window.append(best_piece)

            if not (until_flush := until_flush - 1):
                boundary = _find_convergence_point(window, state.length)
                until_flush = self.longest
                yield _backtrack(window, boundary)
                del window[:boundary], path_scores[:boundary]
        yield _backtrack(window, len(window) - 1)

    def _best_scored(
        self, state: PrefixState, character: str, path_scores: list[float]
    ) -> tuple[str, float]:
        best_piece = character
        best_score = UNREACHABLE_SCORE
        for piece, *_ in (*state.endings, [character]):
            score = path_scores[-len(piece)] + self.scores.get(
                piece, self.unknown_score
            )
            if score > best_score:
                best_piece, best_score = piece, score
        return best_piece, best_score

    def _begin(self, prefix: str) -> PrefixState:
        state = PrefixState(partial(self._go_on, prefix))
        pieces = (
            sys.intern(prefix[i:])
            for i in range(len(prefix))
            if prefix[i:] in self.scores
        )
        state.endings = tuple(
            (piece, -len(piece), self._admitted[piece]) for piece in pieces
        )
        state.length = len(prefix)
        return state

    def _go_on(self, prefix: str, character: str) -> PrefixState:
        self._count_step()
        prefix += character
        while prefix not in self._beginnings:
            prefix = prefix[1:]
        return self._begun[prefix]

    def _merge_alone(self, piece: str) -> list[tuple[float, str, str]]:
        """Run BPE on one piece, returning (next merge priority, first part, last part) per stage."""
        parts, stages = list(piece), []
        while True:
            priorities = [
                self.scores.get(a + b, UNREACHABLE_SCORE)
                for a, b in zip(parts, parts[1:])
            ]
            max_priority = max(priorities, default=UNREACHABLE_SCORE)
            stages.append((max_priority, sys.intern(parts[0]), sys.intern(parts[-1])))
            if max_priority == UNREACHABLE_SCORE:
                return stages
            i = priorities.index(max_priority)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _admits(self, piece: str, prev_piece: str) -> bool:
        """Return whether BPE forms both pieces without merging across them. Ties merge leftmost first."""
        self._count_step()
        left = self._merges[prev_piece] if prev_piece else []
        right = self._merges[piece]
        i = j = 0
        while left:
            (left_priority, _, last), (right_priority, first, _) = left[i], right[j]
            cross_priority = self.scores.get(last + first, UNREACHABLE_SCORE)
            if cross_priority > left_priority and cross_priority >= right_priority:
                return False
            if left_priority == right_priority == UNREACHABLE_SCORE:
                break
            i = i + (left_priority >= right_priority)
            j = j + (left_priority < right_priority)
        return right[-1][1] == piece

    def _count_step(self) -> None:
        self._steps += 1
        if self._steps % MAX_CACHED_STEPS == 0:
            for cache in (*self._begun.values(), *self._admitted.values()):
                cache.clear()


def _find_convergence_point(window: list[str], prefix_length: int) -> int:
    """Return the last boundary shared by the paths to the final ``prefix_length + 1`` positions."""
    active = set(range(len(window) - 1 - prefix_length, len(window)))
    while len(active) > 1:
        active.remove(last := max(active))
        active.add(last - len(window[last]))
    return active.pop()


def _backtrack(window: list[str], end: int) -> list[str]:
    pieces = []
    while end:
        pieces.append(window[end])
        end -= len(window[end])
    return pieces[::-1]
