"""Exact Jaccard similarity self-join of documents on word shingles, using PartEnum signatures.

Near-duplicates share hundreds of signatures and their groups can be arbitrarily large, so
signatures are not joined at the document level. Instead:

1. Deduplicate documents with identical shingle sets.
2. Cluster near-duplicates into *cells* around a pivot, using a few *probe* signatures per set.
3. Where many cells share a signature, merge those similar to the largest (the *hub*) into it. The
   probes miss part of a large group, and the missed sets would otherwise be compared pairwise.
4. Generate candidate pairs of cells that share any signature. No other pair of cells can match.
5. Compare sets exactly within each cell and each candidate pair, in tiles of bounded size. In a
   large cell, members close enough to the pivot skip the pairwise comparison.

Pages built from one template also share signatures without being near-duplicates. Among sets that
share a hot probe, those with enough unique shingles are *isolated* (the ``loner`` column): no two
of them can match, so they are compared only with non-isolated sets.

Cell assignment affects only performance, never the result.
"""

from __future__ import annotations

from fractions import Fraction
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideload.llm.arrays import compute_hamming_distances
from tideload.llm.batches import Columns, map_slices, to_lists, to_matrix
from tideload.llm.components import (
    LINK_SUMMARY_COLUMNS,
    deduplicate_by_digest,
    summarise_cliques,
    summarise_links,
    with_components,
)
from tideload.llm.exchange import find_duplicate_entries
from tideload.llm.partenum import PartEnum
from tideload.llm.rows import extend, select_rows_with_id, deduplicate_by_id
from tideload.llm.shingles import ShingleSets
from tideload.llm.tiles import get_tile_pairs, replicate_to_tiles, map_tiles
from tideload.operators.joins import SizedFrame, lookup_join, store

# One side of a tile has about this many shingles, or this many sets if they are small.
BLOCK_SHINGLES = 1 << 18
BLOCK_SETS = 512
# Sampling settings for detecting boilerplate shingles. They affect performance only.
SAMPLE_SHARE = 0.005
SAMPLE_DOCUMENTS = 1000
COMMON_FROM = 4
MAX_COMMON = 500_000
SMALL_SET_SIGNATURES = 12
CROWDED_FROM = 128
# A signature has a hub if at least this many cells share it. To merge into the hub, a cell needs
# one such signature per SHINGLES_PER_VOTE shingles, because sketches cannot distinguish large sets.
HUB_FROM = 32
SHINGLES_PER_VOTE = 256

SUMMARY = pa.schema(
    {
        "id": pa.int64(),
        "size": pa.int64(),
        "rare": pa.int64(),
        "digest": pa.binary(),
        "sketch": pa.list_(pa.int64()),
        "probes": pa.list_(pa.int64()),
    }
)
MEETING = ("host", "guest", "host_load", "guest_load")
PAIR = ("id", "other_id", "n_shared", "n_either")


class CellGrouping(NamedTuple):
    """Set-to-cell assignments, per-cell statistics, and the cells for each shared signature."""

    members: SizedFrame
    cells: SizedFrame
    shared: DataFrame


class JaccardJoin:
    """Links documents whose sets of ``width``-word shingles meet a Jaccard ``threshold``.

    ASCII letters are lowercased. A text with fewer than ``width`` words is a single shingle. A null
    or blank text has an empty set and matches nothing. Texts are never truncated, and the threshold
    is inclusive. Ids must be integers. Rows are deduplicated by id, and a row with a null id
    matches nothing. Other columns are ignored, and empty input produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        id_column: str = "doc_id",
        text: str = "text",
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        self.width = width
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        self.id_column = id_column
        self.docs = deduplicate_by_id(docs, id_column)
        self.texts = select_rows_with_id(
            self.docs, id_column, text=F.col(text).cast("string")
        )

    def components(self, count_links: bool = True) -> DataFrame:
        """Return ``n_shingles``, ``component_id`` (smallest connected id) and ``n_links`` per id.

        If ``count_links`` is false, ``n_links`` is omitted and a large near-duplicate group costs
        one comparison per member that matches its pivot. Otherwise that shortcut applies only to
        members within half the maximum distance, which all match by the triangle inequality.
        """
        core = self._core((1 + self.threshold) / 2 if count_links else self.threshold)
        summaries = self._compare(self._seats(core), self.threshold, as_pairs=False)
        if core:
            summaries = summaries.union(
                summarise_cliques(core.rows.select("id", "cell", "copies"))
            )
        rows = self._summaries.rows.select("id", "size", "digest")
        return with_components(rows, self._sets, store(summaries)).select(
            F.col("id").alias(self.id_column),
            F.col("size").alias("n_shingles"),
            "component_id",
            *(["n_links"] if count_links else []),
        )

    def deduplicated(self) -> DataFrame:
        """Return the documents, keeping only the smallest id in each connected component."""
        labels = self.components(count_links=False).toDF(
            "id", "n_shingles", "component_id"
        )
        duplicate_ids = store(labels.filter("id != component_id").select("id"))
        return extend(
            self.docs,
            {"id": F.col(self.id_column)},
            lambda staged_df: staged_df.join(
                duplicate_ids.join_side, "id", "left_anti"
            ),
        )

    def pairs(self) -> DataFrame:
        """Return each matching pair of distinct sets once: ``id`` < ``other_id``, ``similarity``.

        A set is identified by its smallest id; see :meth:`membership`. The pair count is quadratic
        in the size of a near-duplicate group, so prefer :meth:`components` unless pairs are needed.
        """
        return self._compare(
            self._seats(None), self.threshold, as_pairs=True
        ).selectExpr(
            "least(id, other_id) AS id",
            "greatest(id, other_id) AS other_id",
            "n_shared / n_either AS similarity",
        )

    def membership(self) -> DataFrame:
        """Map each id to ``representative_id``, the smallest id with the same shingle set.

        A document with an empty set maps to its own id.
        """
        representatives = self._sets.select("digest", F.col("id").alias("first"))
        return lookup_join(self._summaries.rows, representatives, ["digest"]).select(
            F.col("id").alias(self.id_column),
            F.coalesce("first", "id").alias("representative_id"),
        )

    @cached_property
    def _scheme(self) -> PartEnum:
        width = self.width

        def hash_shingles(batch: pa.RecordBatch) -> Columns:
            return [ShingleSets(batch["text"], width).hashes.view(np.int64)]

        fraction = max(
            SAMPLE_SHARE, SAMPLE_DOCUMENTS / max(self.texts.count(), SAMPLE_DOCUMENTS)
        )
        schema = pa.schema({"shingle": pa.int64()})
        sampled = map_slices(
            self.texts.sample(fraction, seed=0), "text", hash_shingles, schema
        )
        frequent = (
            sampled.groupBy("shingle").count().filter(F.col("count") >= COMMON_FROM)
        )
        common = (
            frequent.orderBy(F.desc("count"), "shingle").limit(MAX_COMMON).toArrow()
        )
        return PartEnum(self.threshold, common["shingle"].to_numpy())

    @cached_property
    def _summaries(self) -> SizedFrame:
        width, scheme = self.width, self._scheme

        def summarise(batch: pa.RecordBatch) -> Columns:
            sets = ShingleSets(batch["text"], width)
            signatures, set_indices, is_probe = scheme.signatures(sets)
            sorted_probes = signatures[is_probe][
                np.argsort(set_indices[is_probe], kind="stable")
            ]
            probes = to_lists(
                sorted_probes, np.bincount(set_indices[is_probe], minlength=len(batch))
            )
            n_rare = np.bincount(
                sets.owners[scheme.is_rare(sets)], minlength=len(batch)
            )
            return (
                batch["id"],
                sets.sizes,
                n_rare,
                sets.digests(),
                to_lists(sets.sketches()),
                probes,
            )

        return store(map_slices(self.texts, "text", summarise, SUMMARY))

    @cached_property
    def _sets(self) -> SizedFrame:
        return deduplicate_by_digest(self._summaries.rows)

    @cached_property
    def _pivots(self) -> SizedFrame:
        return _shared_probes(self._sets.rows)

    @cached_property
    def _loners(self) -> SizedFrame | None:
        """Ids of the isolated sets, which cannot match each other, or None if there are none.

        Candidates share a hot probe or consist mostly of common shingles. Two candidates differ in
        at least the shingles unique to each among all candidates. A match may differ in only a
        fraction of the combined size, and an isolated set exceeds its share of that budget.
        """
        if not self._pivots.metrics["crowded"]:
            return None
        width = self.width
        scheme = self._scheme
        sets = self._sets.rows

        def extract_rare_shingles(batch: pa.RecordBatch) -> np.ndarray:
            batch_sets = ShingleSets(batch["text"], width)
            shingles = np.stack(
                [
                    batch_sets.hashes.view(np.int64),
                    batch["id"].to_numpy()[batch_sets.owners],
                ]
            )
            return shingles[:, scheme.is_rare(batch_sets)]

        shared_probes = lookup_join(
            _explode_probes(sets), self._pivots, ["probe"], "inner"
        )
        hot_probe_sets = shared_probes.filter(F.col("holders") >= CROWDED_FROM).select(
            "id", "size", "rare"
        )
        mostly_common = sets.filter("2 * rare < size").select("id", "size", "rare")
        candidates = store(
            hot_probe_sets.union(mostly_common).distinct(), rare=F.sum("rare")
        )

        texts = self.texts.join(candidates.select("id").join_side, "id", "left_semi")
        duplicates = find_duplicate_entries(
            texts,
            extract_rare_shingles,
            ["shingle", "id"],
            candidates.metrics["rare"],
            True,
        )
        shared_counts = candidates.rows.join(
            duplicates.distinct().groupBy("id").count(), "id", "left"
        )
        numerator, denominator = self.threshold.as_integer_ratio()
        is_isolated = f"(rare - zeroifnull(count)) * {denominator + numerator} > size * {denominator - numerator}"
        isolated = store(
            shared_counts.filter(is_isolated).selectExpr("id", "true AS loner")
        )
        return isolated if isolated.count else None

    @cached_property
    def _grouping(self) -> CellGrouping:
        """The probe-based cell assignment, after merging similar cells into their hubs."""
        members = self._probed_members()
        cells = self._cells(members)
        shared = self._shared_signatures(members)
        hub_mapping = self._strays(cells, shared)
        mappings = []
        if hub_mapping:
            members = store(_remap_cells_to_hubs(members.rows, hub_mapping))
            cells = self._cells(members)
            mappings.append(
                hub_mapping.rows.selectExpr("cell", "hub", "boolean(NULL) AS loner")
            )
        if self._loners:
            mappings.append(
                self._loners.rows.selectExpr("id AS cell", "id AS hub", "loner")
            )
        if not mappings:
            return CellGrouping(
                members, cells, shared.selectExpr("*", "boolean(NULL) AS loner")
            )
        remapped = _remap_cells_to_hubs(
            shared, store(reduce(lambda acc, other: acc.union(other), mappings))
        )
        return CellGrouping(members, cells, store(remapped.distinct()).rows)

    def _probed_members(self) -> SizedFrame:
        """Assign each set a ``cell``: the most frequent pivot among its shared probes.

        An isolated set forms a singleton cell.
        """
        eligible_sets = self._sets.rows
        pivots = self._pivots
        if self._loners:
            eligible_sets = eligible_sets.join(
                self._loners.join_side, "id", "left_anti"
            )
            pivots = _shared_probes(eligible_sets)
        votes = lookup_join(
            _explode_probes(eligible_sets),
            pivots.select("probe", "pivot"),
            ["probe"],
            "inner",
        )
        best_pivots = votes.groupBy("id").agg(
            F.mode("pivot", deterministic=True).alias("pivot")
        )
        members = self._sets.rows.join(best_pivots, "id", "left").selectExpr(
            "id",
            "size",
            "copies",
            "sketch",
            "coalesce(pivot, id) AS cell",
            f"greatest(size, {BLOCK_SHINGLES // BLOCK_SETS}) AS load",
        )
        return store(members, shingles=F.zeroifnull(F.sum("size")))

    def _cells(self, members: SizedFrame) -> SizedFrame:
        """Aggregate per-cell statistics, using the pivot's sketch as the cell's ``centre``.

        Members of two cells can match only if the Hamming distance between the centres is at most
        the sum of the cells' radii (``reach``).
        """
        sets = members.rows
        non_pivots = members.rows.filter("cell != id")
        pivot_ids = non_pivots.select("cell").distinct()
        centres = store(
            sets.selectExpr("id AS cell", "sketch AS centre").join(pivot_ids, "cell")
        )
        pivots = sets.filter("cell = id").withColumn("centre", F.col("sketch"))
        with_centres = lookup_join(non_pivots, centres, ["cell"]).unionByName(pivots)

        distance_budget = F.col("size") * float(
            (1 - self.threshold) / (1 + self.threshold)
        )
        cells = with_centres.groupBy("cell", "centre").agg(
            F.max(
                _hamming_distance("sketch", "centre") + F.ceil(distance_budget)
            ).alias("reach"),
            F.max("size").alias("size"),
            F.sum("load").alias("load"),
            F.count("*").alias("members"),
        )
        return store(cells, large=F.count_if(_is_large_cell()))

    def _shared_signatures(self, members: SizedFrame) -> DataFrame:
        """Return distinct (``signature``, ``cell``) rows for signatures found in multiple cells."""
        width, scheme = self.width, self._scheme

        def extract_signatures(batch: pa.RecordBatch) -> np.ndarray:
            signatures, set_indices, _ = scheme.signatures(
                ShingleSets(batch["text"], width)
            )
            return np.stack([signatures, batch["cell"].to_numpy()[set_indices]])

        estimated_entries = members.metrics["shingles"] * scheme.signatures_per_shingle
        estimated_entries += members.count * SMALL_SET_SIGNATURES
        texts = self.texts.join(members.select("id", "cell").join_side, "id")
        duplicates = find_duplicate_entries(
            texts,
            extract_signatures,
            ["signature", "cell"],
            estimated_entries,
            with_first=True,
        )
        return store(duplicates.distinct()).rows

    def _strays(self, cells: SizedFrame, shared: DataFrame) -> SizedFrame | None:
        """Map each mergeable ``cell`` to its largest similar ``hub``; return None if none merge.

        A mergeable cell is at most one match distance outside a larger hub's radius. Isolated sets
        are not merged, since they are never paired with each other anyway.
        """
        counts = shared.groupBy("signature").count()
        hot_signatures = store(
            counts.filter(F.col("count") >= HUB_FROM).select("signature")
        )
        if not hot_signatures.count:
            return None
        candidates = lookup_join(shared, hot_signatures, ["signature"], "inner")
        if self._loners:
            isolated_cells = self._loners.select(F.col("id").alias("cell"))
            candidates = candidates.join(isolated_cells.join_side, "cell", "left_anti")
        candidates = store(candidates.join(cells.rows, "cell")).rows

        ranked_cell = F.struct(
            (-F.col("load")).alias("rank"), "cell", "centre", "reach"
        )
        hubs = store(
            candidates.groupBy("signature").agg(F.min(ranked_cell).alias("hub"))
        )
        votes = lookup_join(candidates, hubs, ["signature"])
        votes = votes.groupBy("cell", "centre", "reach", "size", "hub").count()
        gap = (
            _hamming_distance("centre", "hub.centre")
            - F.col("reach")
            - F.col("hub.reach")
        )
        is_near = gap <= F.col("size") * float(1 / self.threshold - 1)
        mergeable = votes.filter(
            is_near & (F.col("count") * SHINGLES_PER_VOTE >= F.col("size"))
        )
        best_hubs = mergeable.groupBy("cell").agg(F.min("hub")["cell"].alias("hub"))
        hub_mapping = store(best_hubs.filter("hub != cell"))
        return hub_mapping if hub_mapping.count else None

    @cached_property
    def _neighbours(self) -> SizedFrame:
        """Candidate cell pairs (``MEETING`` rows) that share a signature and whose radii overlap."""
        cells = self._grouping.cells.rows.drop("size")
        shared = self._grouping.shared

        # Signatures shared by exactly the same cells, ignoring isolated sets, map to one bucket.
        by_signature = shared.filter("loner IS NULL").groupBy("signature")
        bucket_ids = store(
            by_signature.agg(F.bit_xor(F.xxhash64("cell")).alias("bucket"))
        )
        buckets = store(
            lookup_join(shared, bucket_ids, ["signature"], "inner")
            .drop("signature")
            .distinct()
        )
        tiles = replicate_to_tiles(buckets.rows, ["bucket"], "cell", "loner").join(
            cells, "cell"
        )
        return store(
            map_tiles(tiles, ["bucket"], _candidate_cell_pairs, MEETING).distinct()
        )

    def _core(self, min_similarity: Fraction) -> SizedFrame | None:
        """Return the members of large cells with at least ``min_similarity`` to their pivot."""
        if not self._grouping.cells.metrics["large"]:
            return None
        large_cells = self._grouping.cells.rows.filter(_is_large_cell())
        grids = large_cells.selectExpr(
            "cell", "cell AS host", "1L AS n_rows", "load"
        ).withColumn("n_columns", F.ceil(F.col("load") / BLOCK_SHINGLES))
        members = self._grouping.members.rows.select("id", "cell", "copies", "load")
        pivots = grids.selectExpr("*", "cell AS id", "false AS is_guest")
        right_side = members.selectExpr("id", "cell", "true AS is_guest").join(
            grids, "cell"
        )
        assignments = pivots.unionByName(right_side).selectExpr(
            "*", "false AS on_both_sides", "1L AS copies"
        )
        matches = self._compare(assignments, min_similarity, as_pairs=True).selectExpr(
            "other_id AS id", "id AS cell"
        )
        return store(
            matches.union(large_cells.select("cell", "cell")).join(
                members, ["id", "cell"]
            )
        )

    def _seats(self, core: SizedFrame | None) -> DataFrame:
        """Assign sets to the left (``host``) and right (``guest``) sides of each comparison grid.

        The left side holds one cell's members and the right side those of all cells paired with
        it. A cell is also paired with itself, with its ``core`` excluded from the right side.
        """
        members = self._grouping.members.rows
        cells = self._grouping.cells.rows.filter("members > 1")
        if core:
            core_loads = core.rows.groupBy("cell").agg(F.sum("load").alias("spared"))
            cells = cells.join(core_loads, "cell", "left").fillna({"spared": 0})
            core_flags = core.select("id", F.lit(True).alias("in_core")).join_side
            members = members.join(core_flags, "id", "left").fillna({"in_core": False})
        else:
            cells = cells.withColumn("spared", F.lit(0))
            members = members.withColumn("in_core", F.lit(False))

        self_pairs = cells.filter("load > spared").selectExpr(
            "cell", "cell", "load", "load - spared"
        )
        cell_pairs = self._neighbours.rows.union(self_pairs)
        grids = cell_pairs.groupBy("host").agg(
            F.ceil(F.max("host_load") / BLOCK_SHINGLES).alias("n_rows"),
            F.ceil(F.sum("guest_load") / BLOCK_SHINGLES).alias("n_columns"),
        )
        grids = store(grids)
        left_side = grids.rows.selectExpr("*", "host AS cell", "false AS is_guest")
        right_side = cell_pairs.selectExpr("host", "guest AS cell", "true AS is_guest")
        assignments = left_side.unionByName(
            lookup_join(right_side, grids, ["host"])
        ).join(members, "cell")
        assignments = assignments.filter("NOT (is_guest AND cell = host AND in_core)")
        return assignments.withColumn(
            "on_both_sides", F.expr("cell = host AND NOT in_core")
        )

    def _compare(
        self, assignments: DataFrame, threshold: Fraction, as_pairs: bool
    ) -> DataFrame:
        """Return the matches between each grid's sides, as ``PAIR`` or ``LINK_SUMMARY_COLUMNS``."""
        width, (numerator, denominator) = self.width, threshold.as_integer_ratio()

        def compare_tile(tile: pa.RecordBatch) -> list[np.ndarray]:
            ids, first_rows, set_indices = np.unique(
                tile["id"], return_index=True, return_inverse=True
            )
            is_right = np.asarray(tile["is_guest"])
            on_both_sides = np.asarray(tile["on_both_sides"])[first_rows]
            left_sets = set_indices[~is_right]
            right_sets = set_indices[is_right]
            sets = ShingleSets(tile["text"].take(first_rows), width)
            intersection = sets.overlaps(left_sets, right_sets)
            union = sets.sizes[left_sets, None] + sets.sizes[right_sets] - intersection
            is_mirrored = (
                on_both_sides[left_sets, None]
                & on_both_sides[right_sets]
                & (left_sets[:, None] > right_sets)
            )
            is_match = (
                (denominator * intersection >= numerator * union)
                & ~is_mirrored
                & (left_sets[:, None] != right_sets)
            )
            rows, columns = np.nonzero(is_match)
            left, right = left_sets[rows], right_sets[columns]
            if as_pairs:
                return [ids[left], ids[right], intersection[is_match], union[is_match]]
            return summarise_links(
                ids, tile["copies"].to_numpy()[first_rows], left, right
            )

        passthrough_columns = "id", "host", "copies", "is_guest", "on_both_sides"
        stored = store(assignments.select(*passthrough_columns, "n_rows", "n_columns"))
        assigned_texts = self.texts.join(stored.join_side, "id")
        tiles = assigned_texts.selectExpr(
            "*",
            "pmod(xxhash64(id), if(is_guest, n_columns, n_rows)) AS block",
            "explode(sequence(0, if(is_guest, n_rows, n_columns) - 1)) AS other",
        ).selectExpr(
            *passthrough_columns,
            "text",
            "if(is_guest, other, block) AS tile_row",
            "if(is_guest, block, other) AS tile_column",
        )
        return map_tiles(
            tiles, ["host"], compare_tile, PAIR if as_pairs else LINK_SUMMARY_COLUMNS
        )


def _explode_probes(sets: DataFrame) -> DataFrame:
    return sets.select("id", "size", "rare", F.explode("probes").alias("probe"))


def _shared_probes(sets: DataFrame) -> SizedFrame:
    """Return probes shared by multiple sets, with the set count and smallest id (``pivot``)."""
    counts = (
        _explode_probes(sets)
        .groupBy("probe")
        .agg(F.expr("min(id) pivot"), F.expr("count(*) holders"))
    )
    return store(
        counts.filter("holders > 1"),
        crowded=F.count_if(F.col("holders") >= CROWDED_FROM),
    )


def _remap_cells_to_hubs(rows: DataFrame, mapping: SizedFrame) -> DataFrame:
    """Replace each ``cell`` with its mapped ``hub``, if any, and add the mapping's other columns."""
    return (
        lookup_join(rows, mapping, ["cell"])
        .withColumn("cell", F.coalesce("hub", "cell"))
        .drop("hub")
    )


def _hamming_distance(sketch: str, other: str) -> Column:
    bit_counts = F.zip_with(sketch, other, lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    return F.aggregate(bit_counts, F.lit(0), lambda total, bits: total + bits)


def _is_large_cell() -> Column:
    return (F.col("members") > 1) & (F.col("load") > BLOCK_SHINGLES)


def _candidate_cell_pairs(tile: pa.RecordBatch) -> list[np.ndarray]:
    """Return a tile's cell pairs whose members may match, with the larger cell as ``host``."""
    cell, load, radius = (tile[name].to_numpy() for name in ("cell", "load", "reach"))
    centres, (left, right, pair_mask) = to_matrix(tile["centre"]), get_tile_pairs(tile)
    is_near = (
        compute_hamming_distances(centres[left], centres[right])
        <= radius[left, None] + radius[right]
    )
    is_isolated = np.asarray(tile["loner"].is_valid())
    rows, columns = np.nonzero(
        is_near & pair_mask & ~(is_isolated[left, None] & is_isolated[right])
    )
    first, second = left[rows], right[columns]
    first_is_larger = (load[first] > load[second]) | (
        (load[first] == load[second]) & (cell[first] < cell[second])
    )
    larger = np.where(first_is_larger, first, second)
    smaller = np.where(first_is_larger, second, first)
    return [cell[larger], cell[smaller], load[larger], load[smaller]]
