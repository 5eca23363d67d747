"""Substring deduplication using content-defined chunking.

Texts are split at line ends and at the word ends where a rolling gear hash is minimal within a
sliding window. Boundaries depend on the content, so an insertion only shifts those next to it.
Each chunk is hashed to a digest. Chunk-sized phrases recur by chance in a large corpus, so digests
are matched in *runs*: a chunk is removed only if it is part of a sufficiently long duplicate run.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideload.llm.arrays import mix64, hash_spans
from tideload.llm.batches import Columns, append_computed
from tideload.llm.exchange import find_duplicate_entries
from tideload.llm.rows import (
    extend,
    select_rows_with_id,
    deduplicate_by_id,
    sanitize_utf8,
)
from tideload.llm.words import WHITESPACE, WordBatch

# The 32-bit hash is (hash << GEAR_SHIFT) + GEAR_TABLE[byte], so it covers the last eight bytes.
GEAR_SHIFT = 4
GEAR_TABLE = mix64(
    np.array([ord(" ") if chr(b) in WHITESPACE else b for b in range(256)])
).astype(np.uint32)
BYTES_PER_WORD = 6

SPAN = pa.struct({"start": pa.int64(), "end": pa.int64()})
REMOVAL_SCHEMA = pa.schema(
    {
        "clean_text": pa.string(),
        "removed_words": pa.int64(),
        "removed_spans": pa.list_(SPAN),
    }
)


@dataclass(frozen=True)
class Chunker:
    """Splits texts into chunks of up to ``max_words``, matched in runs of at least ``run_words``.

    A verbatim passage of ``run_words + 2 * max_words + 3`` words (51 by default) always contains
    such a run, regardless of its position. A passage shorter than ``run_words`` never does.
    """

    max_words: int = 8
    run_words: int = 32

    def cuts(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the chunk boundaries as word offsets starting at 0, and whether each ends a line."""
        num_words = len(words.ends)
        padding = self.max_words - 1
        is_line_end = np.zeros(num_words + 1, bool)
        newlines = np.flatnonzero(words.content == ord("\n"))
        is_line_end[np.r_[0, np.searchsorted(words.ends, newlines, side="right")]] = (
            True
        )
        line_bounds = np.flatnonzero(is_line_end)

        # Hashes and windows never cross lines, so a line is chunked the same way in any context.
        before_line = np.repeat(
            words.starts[line_bounds[:-1]] - 1, np.diff(line_bounds)
        )
        hashes = np.zeros(num_words, np.uint32)
        for lag in range(32 // GEAR_SHIFT, 0, -1):
            byte = words.content[np.maximum(words.ends - lag, before_line)]
            hashes = (hashes << GEAR_SHIFT) + GEAR_TABLE[byte]
        hashes |= 1

        padded_hashes = np.pad(hashes, (0, padding))
        window_mins = np.min(
            [padded_hashes[i : i + num_words] for i in range(self.max_words)], axis=0
        )
        window_mins[
            np.arange(num_words) + padding
            >= np.repeat(line_bounds[1:], np.diff(line_bounds))
        ] = 0
        padded_mins = np.pad(window_mins, (padding, 0))
        max_of_mins = np.max(
            [padded_mins[i : i + num_words] for i in range(self.max_words)], axis=0
        )
        bounds = np.flatnonzero(np.r_[True, hashes == max_of_mins] | is_line_end)
        return bounds, is_line_end[bounds]

    def runs(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return digest, id, start and length of the shortest run from each boundary and to each line end.

        Start and length are in bytes. The length includes trailing whitespace; the digest does not.
        """
        words = WordBatch(batch["text"])
        bounds, is_line_end = self.cuts(words)
        digests = hash_spans(words.hashes, bounds[:-1], bounds[1:])

        line_ends = np.flatnonzero(is_line_end)
        tail_starts = (
            np.searchsorted(bounds, bounds[line_ends] - self.run_words, side="right")
            - 1
        )
        start = np.r_[np.arange(len(bounds)), tail_starts]
        stop = np.r_[np.searchsorted(bounds, bounds + self.run_words), line_ends]
        chunk_rows = np.r_[words.text_of[bounds[:-1]], -1]
        is_valid = (chunk_rows[start] == chunk_rows[stop - 1]) & (
            chunk_rows[start] >= 0
        )
        start, stop = start[is_valid], stop[is_valid]

        run_rows = chunk_rows[start]
        byte_offsets = np.r_[words.starts, len(words.content)][bounds]
        return np.stack(
            [
                hash_spans(digests, start, stop).view(np.int64),
                batch["id"].to_numpy()[run_rows],
                byte_offsets[start] - words.offsets[run_rows],
                byte_offsets[stop] - byte_offsets[start],
            ]
        )


def remove_repeats(
    docs: DataFrame,
    chunker: Chunker = Chunker(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Append ``clean_text`` with duplicate passages removed, plus columns describing the removals.

    The first occurrence is kept, ordered by id and then by position in the text. Matching is
    case-sensitive and uses 64-bit digests. A few words may remain at the edges of a passage unless
    both occurrences consist of whole lines. ``removed_spans`` holds half-open code point ranges in
    the original text, and ``removed_words`` counts the words in them.

    Null and empty texts are unchanged, and long texts are searched in full. Rows are deduplicated
    by id, which must be an integer. Rows with a null id pass through and are excluded from matching.
    Output columns replace input columns of the same name. Empty input produces empty output.
    """
    docs = deduplicate_by_id(docs, id_column)
    content = sanitize_utf8(F.col(text))
    texts = select_rows_with_id(docs, id_column, text=content)
    total_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    estimated_runs = 2 * total_bytes // (BYTES_PER_WORD * chunker.max_words)
    run_columns = ["digest", "id", "start", "length"]
    duplicates = find_duplicate_entries(
        texts, chunker.runs, run_columns, estimated_runs, with_first=False
    )
    # Each collected list is bounded: at most two runs per word of the document.
    runs_by_doc = duplicates.groupBy("id").agg(
        F.expr("collect_list(start << 32 | length)").alias("runs")
    )

    def add_removal_columns(staged: DataFrame) -> DataFrame:
        joined = staged.join(runs_by_doc, "id", "left")
        return append_computed(
            joined, ["text", "runs"], _remove_spans_batch, REMOVAL_SCHEMA
        )

    return extend(
        docs,
        {"id": F.col(id_column), "text": content},
        add_removal_columns,
        REMOVAL_SCHEMA.names,
    )


def _remove_spans_batch(texts: pa.Array, runs: pa.ListArray) -> Columns:
    contents = texts.cast(pa.binary()).to_pylist()
    return list(zip(*map(_remove_spans, contents, runs.to_numpy(zero_copy_only=False))))


def _remove_spans(
    content: bytes | None, runs: np.ndarray | None
) -> tuple[bytes | None, int, list]:
    """Remove possibly overlapping runs (``start << 32 | length``); return a ``REMOVAL_SCHEMA`` row."""
    if runs is None:
        return content, 0, []
    starts, lengths = np.divmod(np.sort(runs), 1 << 32)
    ends = np.maximum.accumulate(starts + lengths)
    is_span_start = np.r_[True, starts[1:] > ends[:-1]]

    clean_parts = []
    spans = []
    removed_words = 0
    byte_offset = 0
    char_offset = 0
    for start, end in zip(
        starts[is_span_start].tolist(), ends[np.roll(is_span_start, -1)].tolist()
    ):
        clean_parts.append(content[byte_offset:start])
        removed, byte_offset = content[start:end], end
        char_start = char_offset + len(clean_parts[-1].decode())
        char_offset = char_start + len(removed.decode())
        spans.append((char_start, char_offset))
        removed_words += len(removed.split())
    return b"".join([*clean_parts, content[byte_offset:]]), removed_words, spans
