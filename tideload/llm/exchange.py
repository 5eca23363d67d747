"""Match and count 64-bit keys at a scale of roughly one key per word in the corpus.

Shuffling one Spark row per key would move several times the corpus size. Instead, each task
pre-aggregates about a million keys at a time to one entry per key, and emits one compressed payload
(a *piece*) per key range. A group receives the pieces for one range from one subset of senders (a
*team*), and holds at most about a million entries regardless of key skew. When the corpus needs
more than 512 groups, the shuffle runs in several stages that narrow the ranges and merge the teams,
which keeps pieces large and groups small.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tideload.llm.arrays import (
    coalesce_matrices,
    factorize,
    find_run_bounds,
    flag_run_starts,
)
from tideload.llm.batches import prepare_workers, slice_batches
from tideload.session import get_shuffle_parallelism

GROUP_ENTRIES = 1 << 20
BITS_PER_HOP = 9
# Using several groups per task reduces the skew from groups that hash to the same task.
GROUPS_PER_TASK = 4
FINEST_SPLIT = 64
# Known duplicates use a dedicated channel, in small pieces that can be routed to any task.
FOUND = -1
FOUND_ENTRIES = 4096

ADDRESS = ("channel", "prefix", "team")
PIECES = pa.schema(
    {name: pa.int64() for name in (*ADDRESS, "sender")} | {"piece": pa.binary()}
)
PIECE_ROWS = from_arrow_schema(PIECES)

# Maps a channel to two arrays in key order: whether each key occurs in other blocks, and its count
# in those blocks.
ExternalCountLookup = Callable[[int], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ShuffleStage:
    """A shuffle that partitions keys by their leading ``bits`` and senders into ``teams``."""

    bits: int
    teams: int

    def deal(self, entries: np.ndarray, channel: int, sender: int) -> list[tuple]:
        """Partition key-sorted entries into one ``PIECES`` row per key range."""
        prefixes = entries[0] >> (64 - self.bits)
        team = sender % self.teams
        bounds = find_run_bounds(prefixes)
        return [
            (
                channel,
                prefixes[start],
                team,
                sender,
                _pack_entries(entries[:, start:end]),
            )
            for start, end in zip(bounds, bounds[1:])
        ]


def choose_partition_count(
    amount: float, max_size: int, target_count: int, max_split_factor: int
) -> int:
    """Choose how many partitions of at most ``max_size`` to split ``amount`` into.

    Partitions shrink to reach ``target_count``, but by at most ``max_split_factor``: there is one
    piece per sender and key range, and the overhead of a tiny piece outweighs its payload.
    """
    min_count = max(amount, 1) / max_size
    return math.ceil(max(min_count, min(target_count, max_split_factor * min_count)))


def find_duplicate_entries(
    texts: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], np.ndarray],
    names: Sequence[str],
    estimated_entries: int,
    with_first: bool,
) -> DataFrame:
    """Return entries with duplicate keys, omitting each key's smallest unless ``with_first``.

    ``extract_entries`` converts a slice of ``texts`` (``id``, ``text`` and any other columns) to an
    int64 matrix with one row for each of ``names``, starting with the key. Identical entries count
    as one, but may be returned more than once. ``estimated_entries`` is the approximate entry
    count and is only used to size the groups.
    """
    first_stage, *later_stages = _plan_shuffle_stages(
        texts.sparkSession, estimated_entries
    )

    def partition_entries(
        entries: np.ndarray, stage: ShuffleStage, sender: int
    ) -> pa.Table:
        first_entries, duplicates = _split_duplicates(entries, with_first)
        rows = stage.deal(first_entries, 0, sender)
        for start in range(0, duplicates.shape[1], FOUND_ENTRIES):
            piece = _pack_entries(duplicates[:, start : start + FOUND_ENTRIES])
            rows.append((FOUND, xxhash.xxh32_intdigest(piece), sender, sender, piece))
        return _build_pieces_table(rows)

    def emit_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in coalesce_matrices(
            map(extract_entries, slice_batches(batches, "text")), GROUP_ENTRIES
        ):
            yield from partition_entries(
                entries, first_stage, TaskContext.get().partitionId()
            ).to_batches()

    def apply_stage(pieces: DataFrame, stage: ShuffleStage) -> DataFrame:
        def repartition_group(group: pa.Table) -> pa.Table:
            channel, _, team = _get_address(group)
            if channel == FOUND:
                return group
            return partition_entries(
                np.hstack(_unpack_entries(group, len(names))), stage, team
            )

        return pieces.groupBy(*ADDRESS).applyInArrow(repartition_group, PIECE_ROWS)

    def emit_duplicates(group: pa.Table) -> pa.Table:
        entries = np.hstack(_unpack_entries(group, len(names)))
        duplicates = (
            entries
            if _get_address(group)[0] == FOUND
            else _split_duplicates(entries, with_first)[1]
        )
        return pa.table(list(duplicates), names=list(names))

    prepare_workers(texts.sparkSession)
    # Sort so that a retried task emits the same pieces.
    pieces = texts.sortWithinPartitions("id").mapInArrow(emit_pieces, PIECE_ROWS)
    for stage in later_stages:
        pieces = apply_stage(pieces, stage)
    schema = ", ".join(f"{name} bigint" for name in names)
    return pieces.groupBy(*ADDRESS).applyInArrow(emit_duplicates, schema)


def with_corpus_counts(
    rows: DataFrame,
    rounds: Sequence[
        Callable[[pa.Table, ExternalCountLookup], Iterator[tuple[int, np.ndarray]]]
    ],
    finalise: Callable[[pa.Table, ExternalCountLookup], pa.Table],
    schema: pa.Schema,
    estimated_entries: int,
) -> DataFrame:
    """Process each ``block`` of rows with the counts of its keys across all other blocks.

    Each function in ``rounds`` yields (channel, matrix) pairs for a block. The matrix holds sorted
    distinct keys in its first row and their local counts in the second. Later rounds and
    ``finalise`` receive the same block with the external counts resolved so far.
    ``estimated_entries`` is the approximate number of entries in the largest channel.
    """
    stages = _plan_shuffle_stages(rows.sparkSession, estimated_entries)

    def map_blocks(
        func: Callable[[pa.Table, ExternalCountLookup], pa.Table],
        output_schema: StructType,
    ) -> DataFrame:
        if answers is None:
            return blocks.applyInArrow(
                lambda block: func(block, _make_count_lookup(PIECES.empty_table())),
                output_schema,
            )
        cogrouped = blocks.cogroup(answers.groupBy("sender"))
        return cogrouped.applyInArrow(
            lambda block, block_answers: func(block, _make_count_lookup(block_answers)),
            output_schema,
        )

    def build_requests(
        count_keys: Callable, block: pa.Table, count_lookup: ExternalCountLookup
    ) -> pa.Table:
        sender, pieces = block["block"][0].as_py(), []
        for channel, local_counts in count_keys(block, count_lookup):
            pieces += stages[0].deal(
                np.vstack([local_counts, np.ones_like(local_counts[0])]),
                channel,
                sender,
            )
        return _build_pieces_table(pieces)

    prepare_workers(rows.sparkSession)
    blocks, answers = rows.groupBy("block"), None
    for count_keys in rounds:
        round_answers = _resolve_external_counts(
            map_blocks(partial(build_requests, count_keys), PIECE_ROWS).groupBy(
                *ADDRESS
            ),
            stages,
        )
        answers = round_answers if answers is None else answers.union(round_answers)
    return map_blocks(finalise, from_arrow_schema(schema))


def _resolve_external_counts(
    groups: GroupedData, stages: Sequence[ShuffleStage]
) -> DataFrame:
    """Replace each grouped piece's local counts with the counts for ``ExternalCountLookup``."""
    stage, *later_stages = stages
    if not later_stages:
        return groups.applyInArrow(
            lambda group: _build_response(group, None), PIECE_ROWS
        )

    def forward_requests(group: pa.Table) -> pa.Table:
        channel, _, team = _get_address(group)
        totals, _ = _add_up(_unpack_entries(group, 3))
        return _build_pieces_table(later_stages[0].deal(totals, channel, team))

    answers = _resolve_external_counts(
        groups.applyInArrow(forward_requests, PIECE_ROWS).groupBy(*ADDRESS),
        later_stages,
    )
    answers = answers.withColumn(
        "origin", F.shiftright("prefix", later_stages[0].bits - stage.bits)
    )
    cogrouped = groups.cogroup(answers.groupBy("channel", "origin", "sender"))
    return cogrouped.applyInArrow(_build_response, PIECE_ROWS)


def _build_response(group: pa.Table, answers: pa.Table | None) -> pa.Table:
    requests = _unpack_entries(group, 3)
    (_, totals, block_counts), positions = _add_up(requests)
    if answers is not None:
        is_shared, external_counts = _make_count_lookup(answers)(_get_address(group)[0])
        totals, block_counts = totals + external_counts, block_counts + is_shared

    def encode_response(request: np.ndarray, indices: np.ndarray) -> bytes:
        # Most keys occur in no other block and encode as zeros, which compress well.
        return _compress_matrix(
            (totals[indices] - request[1] + (block_counts[indices] > request[2]))[None]
        )

    responses = pa.array(list(map(encode_response, requests, positions)), pa.binary())
    return group.drop_columns("piece").append_column("piece", responses)


def _add_up(partial_counts: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sum (key, count, block count) matrices by key.

    Return the totals and, for each input matrix, the positions of its keys in the totals.
    """
    keys, *values = np.hstack(partial_counts)
    distinct_keys, codes = factorize(keys)
    sums = np.zeros((len(values), len(distinct_keys)), np.int64)
    for sum_row, value_row in zip(sums, values):
        np.add.at(sum_row, codes, value_row)
    end_offsets = np.cumsum([matrix.shape[1] for matrix in partial_counts])
    return np.vstack([distinct_keys, sums]), np.split(codes, end_offsets[:-1])


def _make_count_lookup(answers: pa.Table) -> ExternalCountLookup:
    def get_external_counts(channel: int) -> tuple[np.ndarray, np.ndarray]:
        pieces = answers.filter(pc.equal(answers["channel"], channel)).sort_by(
            "prefix"
        )["piece"]
        responses = (_decompress_matrix(piece, 1)[0] for piece in pieces.to_pylist())
        encoded_counts = np.concatenate([np.empty(0, np.int64), *responses])
        return encoded_counts > 0, np.maximum(encoded_counts - 1, 0)

    return get_external_counts


def _split_duplicates(
    entries: np.ndarray, with_first: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smallest entry for each key and the duplicate entries, both sorted by key."""
    entries = entries.take(np.argsort(entries[0]), axis=1)
    is_first = flag_run_starts(entries[0])
    tied_indices = np.flatnonzero(~(is_first & np.roll(is_first, -1)))
    tied_entries = entries.take(tied_indices, axis=1)
    entries[:, tied_indices] = tied_entries = tied_entries.take(
        np.lexsort(tied_entries[::-1]), axis=1
    )

    tied_entries = tied_entries.compress(flag_run_starts(*tied_entries), axis=1)
    is_repeat = ~flag_run_starts(tied_entries[0])
    duplicate_mask = is_repeat | np.roll(is_repeat, -1) if with_first else is_repeat
    return entries.compress(is_first, axis=1), tied_entries.compress(
        duplicate_mask, axis=1
    )


def _plan_shuffle_stages(spark: SparkSession, entries: int) -> list[ShuffleStage]:
    target_groups = min(
        GROUPS_PER_TASK * get_shuffle_parallelism(spark), 1 << BITS_PER_HOP
    )
    bits = max(
        (
            choose_partition_count(entries, GROUP_ENTRIES, target_groups, FINEST_SPLIT)
            - 1
        ).bit_length(),
        1,
    )
    num_stages = math.ceil(bits / BITS_PER_HOP)
    prefix_lengths = (
        math.ceil(bits * stage / num_stages) for stage in range(1, num_stages + 1)
    )
    return [ShuffleStage(length, 1 << (bits - length)) for length in prefix_lengths]


def _get_address(group: pa.Table) -> list[int]:
    return [group[name][0].as_py() for name in ADDRESS]


def _build_pieces_table(rows: list[tuple]) -> pa.Table:
    columns = [list(column) for column in zip(*rows)]
    return pa.table(columns, schema=PIECES) if rows else PIECES.empty_table()


def _pack_entries(entries: np.ndarray) -> bytes:
    """Compress entries, delta-encoding the sorted keys so that they need fewer bits."""
    return _compress_matrix(np.vstack([np.diff(entries[0], prepend=0), entries[1:]]))


def _unpack_entries(group: pa.Table, width: int) -> list[np.ndarray]:
    matrices = [
        _decompress_matrix(piece, width) for piece in group["piece"].to_pylist()
    ]
    for entries in matrices:
        np.cumsum(entries[0], out=entries[0])
    return matrices


def _compress_matrix(matrix: np.ndarray) -> bytes:
    """Compress each row's byte planes separately, so that unused bits take almost no space."""
    planes = matrix.view(np.uint8).reshape(len(matrix), -1, 8).transpose(0, 2, 1).copy()
    compressor = zstandard.ZstdCompressor(level=1).compressobj(size=matrix.nbytes)
    chunks = []
    for plane in planes.reshape(-1, matrix.shape[1]):
        chunks += compressor.compress(plane), compressor.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*chunks, compressor.flush()])


def _decompress_matrix(piece: bytes, width: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(piece), np.uint8).reshape(width, 8, -1)
    return planes.transpose(0, 2, 1).copy().view(np.int64).reshape(width, -1)
