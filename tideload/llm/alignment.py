"""Align the tokens of two tokenizers on the same texts, e.g. for cross-tokenizer distillation.

A *shared boundary* (or cut) is a byte offset at which a token ends in both sequences. These
boundaries split the sequences into *groups* that decode to the same bytes, and the pair of tokens
that ends a group is a *link*. Boundaries are found by divide and conquer: binary search for one
near the middle of an interval, then repeat in both halves.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideload.llm.batches import (
    Columns,
    map_batches,
    slice_batches,
    to_lists,
    with_computed_columns,
)
from tideload.llm.tokenizer_files import ByteTokenizer, CachingEncoder
from tideload.operators.joins import store

ID_BITS = 32
# In a link, one token's bytes are a suffix of the other's, so the vocabularies bound the number of
# distinct links: about half a million for 50,000 and 32,000 tokens, regardless of corpus size.
MAX_DISTINCT_LINKS = 1 << 24
PARTIAL_COUNTS_PER_MERGE = 32

_ID_LIST_TYPE = pa.list_(pa.int32())
ALIGNMENT_FIELDS = {
    "n_a": pa.int64(),
    "n_b": pa.int64(),
    "n_groups": pa.int64(),
    "ids_a": _ID_LIST_TYPE,
    "ids_b": _ID_LIST_TYPE,
    "cuts_a": _ID_LIST_TYPE,
    "cuts_b": _ID_LIST_TYPE,
    "links": pa.list_(pa.int64()),
    "groups": pa.string(),
}
LINK_SCORES_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("n_links", "n_best", "count_sum")}
)


def align_tokens(
    docs_df: DataFrame,
    tokenizer_a: str,
    tokenizer_b: str,
    outputs: Sequence[str] = ("ids_a", "ids_b", "cuts_a", "cuts_b"),
    text_col: str = "text",
) -> DataFrame:
    """Encode each space-prefixed text with two tokenizer files and append the given ``outputs``.

    - ``ids_a``, ``ids_b``: the token ids, with their counts in ``n_a`` and ``n_b``.
    - ``cuts_a``, ``cuts_b``: the cumulative token count at the end of each of the ``n_groups``.
    - ``links``: per group, A's last id shifted left by ``ID_BITS``, plus B's last id.
    - ``groups``: the ids serialized as a string, in the form ``a1,a2|b1;a3|b2,b3``.

    Special token strings are treated as plain text. A text that is null, empty or invalid UTF-8, or
    that does not round-trip byte for byte through both tokenizers, has no tokens: its outputs are
    zeros, empty lists and an empty string. Texts are never truncated. Rows are aligned
    independently, without a shuffle, so duplicates are preserved and row ids do not matter. Input
    columns with the same name as an output are replaced. Empty input returns an empty DataFrame.
    """
    spark = docs_df.sparkSession
    schema = pa.schema({name: ALIGNMENT_FIELDS[name] for name in outputs})
    tokenizers = (
        ByteTokenizer.load(spark, path) for path in (tokenizer_a, tokenizer_b)
    )
    # Broadcast the two vocabulary files. Workers reuse the state built from them across tasks.
    encoder_broadcast = spark.sparkContext.broadcast(CachingEncoder(*tokenizers))

    def align_batch(texts: pa.Array) -> Columns:
        aligned = _AlignedBatch(encoder_broadcast.value, texts)
        return [getattr(aligned, name) for name in schema.names]

    return with_computed_columns(
        docs_df,
        F.try_validate_utf8(F.col(text_col).cast("string")),
        align_batch,
        schema,
    )


def count_links(aligned_df: DataFrame, links_col: str = "links") -> DataFrame:
    """Return each linked (``id_a``, ``id_b``) pair with its ``count`` across all rows.

    ``is_best`` flags the highest count per ``id_b``, including ties, which maps B's vocabulary to
    A's. Each task pre-aggregates to one count per pair, so frequent pairs do not skew the shuffle.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partial_counts = []
        for batch in slice_batches(batches, "links"):
            partial_counts.append(
                pa.Table.from_struct_array(batch["links"].flatten().value_counts())
            )
            if len(partial_counts) > PARTIAL_COUNTS_PER_MERGE:
                partial_counts = [_merge_counts(partial_counts)]
        if partial_counts:
            yield from (
                batch.columns for batch in _merge_counts(partial_counts).to_batches()
            )

    schema = pa.schema({"link": pa.int64(), "count": pa.int64()})
    return (
        map_batches(
            aligned_df.select(F.col(links_col).alias("links")), count_partition, schema
        )
        .groupBy(
            F.expr(f"int(shiftright(link, {ID_BITS})) AS id_a"),
            F.expr(f"int(link % {1 << ID_BITS}) AS id_b"),
        )
        .agg(F.sum("count").alias("count"))
        .selectExpr("*", "count = max(count) OVER (PARTITION BY id_b) AS is_best")
    )


def score_links(
    aligned_df: DataFrame, counts_df: DataFrame, links_col: str = "links"
) -> DataFrame:
    """Append frequency scores for each row's links, using the output of :func:`count_links`.

    ``n_links`` is the number of links, ``n_best`` the number flagged ``is_best``, and ``count_sum``
    the sum of their counts. An unknown link counts as 0, and a null list has no links. The lookup
    table is bounded by the vocabularies, so it is size-checked and broadcast to avoid a shuffle.
    """
    stored = store(
        counts_df.selectExpr(f"shiftleft(bigint(id_a), {ID_BITS}) + id_b AS link", "*")
    )
    if stored.count > MAX_DISTINCT_LINKS:
        raise ValueError(
            f"{stored.count} different links are more than two vocabularies can form"
        )
    columns = stored.rows.select("link", "is_best", "count").toArrow().columns
    lookup = aligned_df.sparkSession.sparkContext.broadcast(
        _LinkTable(*map(np.asarray, columns))
    )
    return with_computed_columns(
        aligned_df,
        F.col(links_col),
        lambda link_lists: lookup.value.score(link_lists),
        LINK_SCORES_SCHEMA,
    )


def find_shared_boundaries(
    offsets_a: np.ndarray, offsets_b: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the end of every group, in order, as cumulative token counts in A and in B.

    ``offsets_a[n]`` and ``offsets_b[n]`` are the byte length of the first ``n`` tokens. Each
    interval of A's tokens from ``starts`` to ``stops`` must begin and end at a shared boundary. Its
    token boundaries are tested from the middle outwards, each by binary search in B's offsets, and
    it is split at the first match. An interval with no match is a group. All intervals at the same
    depth are processed in one vectorized pass.
    """
    a_to_b = np.zeros(len(offsets_a), np.int32)
    a_to_b[stops] = np.searchsorted(offsets_b, offsets_a[stops])
    # Represent each interval by its first and last untested interior boundary.
    first, last = starts + 1, stops - 1
    while (has_candidates := first <= last).any():
        first = first[has_candidates]
        last = last[has_candidates]
        left, right = _split_near_middle(offsets_a, offsets_b, first, last, a_to_b)
        first = np.column_stack([first, right]).ravel()
        last = np.column_stack([left, last]).ravel()
    boundaries = np.flatnonzero(a_to_b)
    return boundaries, a_to_b[boundaries]


def _split_near_middle(
    offsets_a: np.ndarray,
    offsets_b: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    a_to_b: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Record in ``a_to_b`` the shared boundary closest to the middle of each interval.

    Return the nearest untested boundaries to its left and right.
    """
    left = (first + last) >> 1
    right = left + 1
    active = np.arange(len(first))
    search_left = True
    while len(active):
        cursors = left if search_left else right
        candidates_a = cursors[active]
        cursors[active] = candidates_a - 1 if search_left else candidates_a + 1
        target_offsets = offsets_a[candidates_a]
        candidates_b = np.searchsorted(offsets_b, target_offsets)
        is_shared = offsets_b[candidates_b] == target_offsets
        a_to_b[candidates_a] = candidates_b * is_shared
        active = active[~is_shared]
        search_left = not search_left
        has_candidates = (left[active] >= first[active]) | (
            right[active] <= last[active]
        )
        active = active[has_candidates]
    return left, right


class _TokenizedBatch:
    """One tokenizer's flattened token ids for a batch, with ``bounds`` delimiting each text."""

    def __init__(
        self, tokenizer: ByteTokenizer, ids: pa.ListArray, is_valid: np.ndarray
    ):
        self.vocabulary = len(tokenizer.token_lengths)
        self.counts = ids.value_lengths().to_numpy() * is_valid
        self.bounds = np.r_[0, np.cumsum(self.counts)]
        self.ids = (
            (ids if is_valid.all() else ids.filter(is_valid)).flatten().to_numpy()
        )
        self.offsets = np.r_[0, np.cumsum(tokenizer.token_lengths[self.ids])]


class _AlignedBatch:
    """The ``ALIGNMENT_FIELDS`` for a batch of texts. Output columns are computed on access."""

    def __init__(self, encoder: CachingEncoder, texts: pa.Array):
        prefixed = pc.binary_join_element_wise(
            "", texts.cast(pa.string()).fill_null(""), " "
        )
        encoded = list(zip(encoder.models, encoder.encode(prefixed)))
        is_valid = pc.binary_length(prefixed).to_numpy() > 1
        for tokenizer, ids in encoded:
            is_valid &= np.asarray(
                pc.equal(tokenizer.spell(ids), prefixed.cast(pa.binary()))
            )
        self.a, self.b = a, b = [
            _TokenizedBatch(tokenizer, ids, is_valid) for tokenizer, ids in encoded
        ]
        self.ends_a, self.ends_b = find_shared_boundaries(
            a.offsets, b.offsets, a.bounds[:-1], a.bounds[1:]
        )
        self.n_a, self.n_b = a.counts, b.counts
        self.n_groups = np.diff(np.searchsorted(self.ends_a, a.bounds, side="right"))

    @property
    def ids_a(self) -> pa.Array:
        return to_lists(self.a.ids, self.n_a)

    @property
    def ids_b(self) -> pa.Array:
        return to_lists(self.b.ids, self.n_b)

    @property
    def cuts_a(self) -> pa.Array:
        return to_lists(
            self.ends_a - np.repeat(self.a.bounds[:-1], self.n_groups), self.n_groups
        )

    @property
    def cuts_b(self) -> pa.Array:
        return to_lists(
            self.ends_b - np.repeat(self.b.bounds[:-1], self.n_groups), self.n_groups
        )

    @property
    def links(self) -> pa.Array:
        last_a = self.a.ids[self.ends_a - 1].astype(np.int64)
        last_b = self.b.ids[self.ends_b - 1]
        return to_lists(last_a << ID_BITS | last_b, self.n_groups)

    @property
    def groups(self) -> pa.Array:
        a = self.a
        b = self.b
        vocab_size = max(self.a.vocabulary, self.b.vocabulary)
        group_sizes = np.column_stack(
            [np.diff(ends, prepend=0) for ends in (self.ends_a, self.ends_b)]
        )
        is_from_a = np.repeat(
            np.tile([True, False], len(group_sizes)), group_sizes.ravel()
        )
        indices = np.empty(len(is_from_a), np.int32)
        indices[np.flatnonzero(is_from_a)], indices[np.flatnonzero(~is_from_a)] = (
            a.ids,
            b.ids,
        )
        last_positions = self.ends_a + self.ends_b - 1
        indices[last_positions - group_sizes[:, 1]] += vocab_size
        indices[last_positions] += 2 * vocab_size
        delimited_ids = pa.ListArray.from_arrays(
            a.bounds + b.bounds, _build_delimited_numbers(vocab_size).take(indices)
        )
        serialized = pc.binary_join(delimited_ids, pa.scalar(b""))
        return pc.ascii_rtrim(serialized.view(pa.string()), ";")


@dataclass(frozen=True)
class _LinkTable:
    links: np.ndarray
    is_best: np.ndarray
    counts: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.links)

    def score(self, link_lists: pa.ListArray) -> Columns:
        """Compute the ``LINK_SCORES_SCHEMA`` columns for each list of links."""
        lengths = link_lists.value_lengths().fill_null(0).to_numpy()
        bounds = np.r_[0, np.cumsum(lengths)]
        row_indices = self._index.get_indexer(link_lists.flatten().to_numpy())

        def sum_per_list(values: np.ndarray) -> np.ndarray:
            # An unknown link has index -1, which selects the appended zero.
            return np.diff(
                np.r_[0, np.cumsum(np.append(values, 0)[row_indices])][bounds]
            )

        return lengths, sum_per_list(self.is_best), sum_per_list(self.counts)


@lru_cache(maxsize=2)
def _build_delimited_numbers(size: int) -> pa.BinaryArray:
    """Format the integers below ``size`` once per trailing delimiter: comma, pipe and semicolon."""
    return pa.array(
        [
            f"{number}{delimiter}".encode()
            for delimiter in ",|;"
            for number in range(size)
        ]
    )


def _merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
    totals = (
        pa.concat_tables(partial_counts)
        .group_by("values", False)
        .aggregate([("counts", "sum")])
    )
    return pa.table({"values": totals["values"], "counts": totals["counts_sum"]})
