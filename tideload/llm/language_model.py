"""Score texts with a distributed corpus-wide n-gram model that need not fit on one machine.

Documents are packed into blocks. Each block contributes its n-grams to the corpus-wide counts and
receives the totals for only those n-grams. It then builds the part of the backoff automaton that
its texts can reach and scores them with it. The model is never pruned, collected or broadcast.

Unigrams and bigrams are counted first. A longer n-gram containing a bigram unique to its block
cannot occur in another block, so only the rest are shuffled. N-gram keys are full 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideload.llm.arrays import (
    GOLDEN_RATIO_64,
    coalesce_matrices,
    mix64,
    factorize,
    find_run_bounds,
    flag_run_starts,
)
from tideload.llm.automaton import BackoffAutomaton, Ngrams, Smoothing
from tideload.llm.batches import Columns, map_batches, slice_batches
from tideload.llm.exchange import (
    ExternalCountLookup,
    choose_partition_count,
    with_corpus_counts,
)
from tideload.llm.rows import integer_id
from tideload.llm.words import WordBatch
from tideload.session import get_shuffle_parallelism

BLOCK_TOKENS = 1 << 20
FINEST_SPLIT = 8
VOCABULARY_RUN = 1 << 22
START, END = mix64(np.array([-1, -2]))

SCORES = pa.schema(
    {
        "id": pa.int64(),
        "held_out": pa.bool_(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "train_tokens": pa.int64(),
        "base_score": pa.float64(),
        "score": pa.float64(),
        "perplexity": pa.float64(),
    }
)


def score_texts(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Train an n-gram model on the rows that are not ``held_out``, and score every row with it.

    A text is tokenised into words, with ASCII letters lowercased, plus an end token. The result has
    the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``
    (total over all training rows), the text's log10 probability under the unigram model
    (``base_score``) and the full model (``score``), and its per-token ``perplexity``.

    A null or empty text has only the end token, and texts are never truncated. A null ``held_out``
    is treated as true. Ids must be integers; rows with duplicate or null ids are still counted and
    scored. With no training rows, all scores are 0. Other columns are ignored, and empty input
    produces an empty result.
    """
    if order < 1:
        raise ValueError("order must be positive")
    rows = docs.select(
        integer_id(docs, id_column),
        F.coalesce(held_out, F.lit(True)).alias("held_out"),
        F.col(text).cast("string").alias("text"),
    )
    total_tokens, train_tokens, vocab_size = _count_tokens(rows)
    denominator = train_tokens + smoothing.pseudocount * (vocab_size + 1)

    def count_short_ngrams(
        block: pa.Table, lookup_external: ExternalCountLookup
    ) -> Iterator[tuple[int, np.ndarray]]:
        by_length = _TokenStream(_unpack_block(block)).ngrams(
            min(order, 2), lookup_external
        )
        return enumerate(ngrams.sent() for ngrams in by_length)

    def count_long_ngrams(
        block: pa.Table, lookup_external: ExternalCountLookup
    ) -> Iterator[tuple[int, np.ndarray]]:
        by_length = islice(
            _TokenStream(_unpack_block(block)).ngrams(order, lookup_external), 2, None
        )
        return enumerate((ngrams.sent() for ngrams in by_length), start=2)

    def score_block(packed: pa.Table, lookup_external: ExternalCountLookup) -> pa.Table:
        block = _unpack_block(packed)
        stream = _TokenStream(block)
        block = block.drop_columns("text")
        tokens, counts, higher_orders = stream.linked_ngrams(order, lookup_external)
        probabilities = (counts + smoothing.pseudocount) / denominator
        # The start token is given, not predicted.
        probabilities[tokens[0]] = 1.0
        automaton = BackoffAutomaton(
            probabilities, counts, higher_orders, tokens[-1], smoothing
        )

        score = stream.sum_per_text(automaton.traverse(tokens))
        n_tokens = stream.lengths - 1
        columns = [
            block["id"],
            block["held_out"],
            n_tokens,
            stream.sum_per_text((counts > 0)[tokens] & (tokens != tokens[0])),
            np.full(len(block), train_tokens),
            stream.sum_per_text(np.log10(probabilities)[tokens]),
            score,
            10 ** (-score / n_tokens),
        ]
        return pa.table(columns, schema=SCORES)

    n_partitions = choose_partition_count(
        total_tokens,
        BLOCK_TOKENS,
        get_shuffle_parallelism(docs.sparkSession),
        FINEST_SPLIT,
    )
    packed = _pack_blocks(rows.coalesce(n_partitions))
    rounds = (
        [count_short_ngrams, count_long_ngrams] if order > 2 else [count_short_ngrams]
    )
    scores = with_corpus_counts(packed, rounds, score_block, SCORES, total_tokens)
    return scores.withColumnRenamed("id", id_column)


class _NgramCounts(NamedTuple):
    """A block's distinct n-grams of one length.

    Per n-gram: its hash (``keys``), its training count in the block (``counts``) and whether it is
    shuffled (``travels``). Per occurrence: its n-gram index (``numbers``) and the position of its
    last token (``positions``).
    """

    keys: np.ndarray
    counts: np.ndarray
    travels: np.ndarray
    numbers: np.ndarray
    positions: np.ndarray

    def sent(self) -> np.ndarray:
        return np.stack([self.keys[self.travels], self.counts[self.travels]])

    def totals(self, external_counts: np.ndarray) -> np.ndarray:
        totals = self.counts.copy()
        totals[self.travels] += external_counts
        return totals


class _TokenStream:
    """Texts concatenated into one array of token hashes, each wrapped in ``START`` and ``END``."""

    def __init__(self, rows: pa.Table):
        hashes, lengths = [], []
        for batch in slice_batches(rows.to_batches(), "text"):
            words = WordBatch(batch["text"], fold_case=True)
            padded = np.full(len(words.hashes) + 2 * len(batch), END)
            padded[words.bounds[:-1] + 2 * np.arange(len(batch))] = START
            padded[np.arange(len(words.hashes)) + 2 * words.text_of + 1] = words.hashes
            hashes.append(padded)
            lengths.append(words.counts + 2)
        self.hashes = np.concatenate(hashes)
        self.lengths = np.concatenate(lengths)
        self.trains = np.repeat(~rows["held_out"].to_numpy(), self.lengths)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(self.lengths) - self.lengths)

    def ngrams(
        self, order: int, lookup_external: ExternalCountLookup
    ) -> Iterator[_NgramCounts]:
        """Yield the n-gram counts for each length up to ``order``.

        Lengths above two require the bigram results from ``lookup_external``.
        """
        keys = self.hashes
        positions = np.arange(len(self.hashes), dtype=np.int32)
        may_be_shared = ends_shared_bigram = np.ones(len(keys), bool)
        for length in range(1, order + 1):
            unique_keys, codes = factorize(keys.view(np.int64))
            counts = np.bincount(
                codes[self.trains[positions]], minlength=len(unique_keys)
            )
            needs_shuffle = np.empty(len(unique_keys), bool)
            needs_shuffle[codes] = may_be_shared
            yield _NgramCounts(unique_keys, counts, needs_shuffle, codes, positions)
            if length == order:
                return
            if length == 2:
                may_be_shared = ends_shared_bigram[positions] = lookup_external(1)[0][
                    codes
                ]
            has_next = self.hashes[positions] != END
            positions = positions[has_next] + 1
            keys = mix64(keys[has_next] * GOLDEN_RATIO_64 + self.hashes[positions])
            may_be_shared = may_be_shared[has_next] & ends_shared_bigram[positions]

    def linked_ngrams(
        self, order: int, lookup_external: ExternalCountLookup
    ) -> tuple[np.ndarray, np.ndarray, list[Ngrams]]:
        """Return token ids, unigram counts and higher-order n-grams. All counts are corpus-wide."""
        by_length = self.ngrams(order, lookup_external)
        unigrams = next(by_length)
        tokens = unigrams.numbers
        lower_order_ids = unigrams.numbers.copy()
        higher_orders = []
        for channel, ngrams in enumerate(by_length, start=1):
            ends = np.empty(len(ngrams.keys), np.int32)
            totals = ngrams.totals(lookup_external(channel)[1])
            ends[ngrams.numbers] = ngrams.positions
            higher_orders.append(
                Ngrams(
                    totals,
                    tokens[ends],
                    lower_order_ids[ends - 1],
                    lower_order_ids[ends],
                )
            )
            lower_order_ids[ngrams.positions] = ngrams.numbers
        return tokens, unigrams.totals(lookup_external(0)[1]), higher_orders


def _pack_blocks(rows: DataFrame) -> DataFrame:
    """Pack each partition into compressed blocks of about ``BLOCK_TOKENS``, even if rows repeat."""
    block_size = BLOCK_TOKENS

    def assign_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        cumulative_tokens = np.zeros(1, np.int64)
        for batch in slice_batches(batches, "text"):
            cumulative_tokens = cumulative_tokens[-1] + np.cumsum(
                WordBatch(batch["text"]).counts + 1
            )
            for start, end in pairwise(
                find_run_bounds(cumulative_tokens // block_size)
            ):
                yield cumulative_tokens[start] // block_size, batch[start:end]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block_index, parts in groupby(assign_blocks(batches), key=itemgetter(0)):
            block = pa.concat_batches([part for _, part in parts])
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
            with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
                writer.write(block)
            block_id = mix64(
                np.array([TaskContext.get().partitionId() << 32 | block_index])
            )
            yield block_id.view(np.int64), [sink.getvalue().to_pybytes()]

    # Sort within partitions so that a retried task produces the same blocks.
    sorted_df = rows.sortWithinPartitions(*rows.columns)
    return map_batches(
        sorted_df, pack, pa.schema({"block": pa.int64(), "rows": pa.binary()})
    )


def _unpack_block(block: pa.Table) -> pa.Table:
    return pa.ipc.open_stream(block["rows"][0].as_buffer()).read_all()


def _count_tokens(rows: DataFrame) -> tuple[int, int, int]:
    """Return the total token count, training token count and training vocabulary size."""

    def extract_vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield a partition's distinct training tokens, then a totals row with a null token."""
        totals = np.zeros((2, 1), np.int64)

        def extract_training_tokens(batch: pa.RecordBatch) -> np.ndarray:
            stream = _TokenStream(pa.table(batch))
            tokens = stream.hashes[stream.trains & (stream.hashes != START)]
            totals[:, 0] += len(stream.hashes) - len(batch), len(tokens)
            return tokens.view(np.int64)[None]

        for (tokens,) in coalesce_matrices(
            map(extract_training_tokens, slice_batches(batches, "text")), VOCABULARY_RUN
        ):
            tokens.sort()
            tokens = tokens[flag_run_starts(tokens)]
            yield tokens, pa.nulls(len(tokens)), pa.nulls(len(tokens))
        yield [None], *totals

    schema = pa.schema(
        {name: pa.int64() for name in ("token", "tokens", "train_tokens")}
    )
    by_token = (
        map_batches(rows, extract_vocabulary, schema).groupBy(*schema.names).count()
    )
    totals = ("sum(tokens * count)", "sum(train_tokens * count)", "count(token)")
    return tuple(total or 0 for total in by_token.selectExpr(*totals).first())
