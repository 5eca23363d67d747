"""Compute each row's connected component and link count from links between rows."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideload.llm.arrays import coalesce_matrices, factorize
from tideload.llm.batches import map_batches
from tideload.operators.joins import SizedFrame, lookup_join, store

EDGES_PER_TASK = 1 << 20
EDGE_SCHEMA = pa.schema({"id": pa.int64(), "root": pa.int64()})
# A linked row's id, its minimum known reachable id, and the number of links found for it.
LINK_SUMMARY_COLUMNS = ("id", "root", "links")


def deduplicate_by_digest(df: DataFrame) -> SizedFrame:
    """Return one row per non-null ``digest``, with its minimum ``id`` and a ``copies`` count.

    All other columns must be functionally dependent on the digest.
    """
    other_aggs = (
        F.first(name).alias(name) for name in df.columns if name not in ("id", "digest")
    )
    grouped = df.dropna(subset="digest").groupBy("digest")
    return store(
        grouped.agg(F.min("id").alias("id"), F.count("*").alias("copies"), *other_aggs)
    )


def summarise_links(
    ids: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> list[np.ndarray]:
    """Aggregate links (index pairs into ``ids``) to ``LINK_SUMMARY_COLUMNS``, one row per node."""
    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    sorted_ids, codes = factorize(ids)
    roots = sorted_ids[
        _find_component_roots(len(sorted_ids), codes[left], codes[right])
    ][codes]
    return [column[link_counts > 0] for column in (ids, roots, link_counts)]


def summarise_cliques(members: DataFrame) -> DataFrame:
    """Return ``LINK_SUMMARY_COLUMNS`` for (id, pivot, copies) rows, with one clique per pivot."""
    members = members.toDF("id", "root", "copies")
    totals = store(members.groupBy("root").agg(F.sum("copies").alias("total")))
    return lookup_join(members, totals, ["root"]).selectExpr(
        "id", "root", "total - copies AS links"
    )


def with_components(
    df: DataFrame, deduplicated: SizedFrame, summaries: SizedFrame
) -> DataFrame:
    """Add ``component_id`` and ``n_links`` to ``df``, given links between its deduplicated rows.

    Rows with the same ``digest`` are linked to each other; rows with a null digest have no links.
    """
    roots = connected_components(summaries.select("id", "root")).rows
    degrees = summaries.rows.groupBy("id").agg(F.sum("links").alias("links"))
    labels = deduplicated.rows.join(roots, "id", "left").join(degrees, "id", "left")
    labels = labels.selectExpr(
        "digest",
        "coalesce(root, id) AS component_id",
        "copies - 1 + zeroifnull(links) AS n_links",
    )
    defaults = {
        "component_id": F.coalesce("component_id", "id"),
        "n_links": F.zeroifnull("n_links"),
    }
    return lookup_join(df, store(labels.filter("n_links > 0")), ["digest"]).withColumns(
        defaults
    )


def connected_components(
    edges: SizedFrame, edges_per_task: int = EDGES_PER_TASK
) -> SizedFrame:
    """Map each node of the (``id``, ``root``) edges to the minimum id in its component.

    The minimum node itself is omitted. In each iteration, every task contracts its partition of
    the edges into stars, which are then merged across tasks with a large-star and a small-star
    step (Kiveris et al., 2014). Even long chains converge in a few iterations. Every step is
    materialised, so losing an executor recomputes at most that step.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        matrices = (
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        )
        for edge_matrix in coalesce_matrices(matrices, edges_per_task):
            nodes, codes = factorize(edge_matrix.ravel())
            roots = nodes[_find_component_roots(len(nodes), *codes.reshape(2, -1))]
            yield [nodes[nodes != roots], roots[nodes != roots]]

    while True:
        num_tasks = max(1, math.ceil(edges.count / edges_per_task))
        edges = store(
            map_batches(edges.rows.coalesce(num_tasks), contract_edges, EDGE_SCHEMA)
        )
        if _is_star_forest(edges.rows):
            return edges
        edges = store(_small_star(store(_large_star(edges.rows)).rows))


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node in the component of each node in ``range(num_nodes)``."""
    parents = np.arange(num_nodes)
    while len(left):
        np.minimum.at(
            parents, np.maximum(left, right), np.minimum(left, right, dtype=np.int64)
        )
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
        left, right = left[left != right], right[left != right]
    return parents


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, id, true, root, false) AS (node, points)")
    violates_star = F.expr("any(points) AND count(*) > 1").alias("tangled")
    return not endpoints.groupBy("node").agg(violates_star).filter("tangled").count()


def _min_neighbours(edges: DataFrame, join_key: str) -> SizedFrame:
    return store(
        edges.groupBy(F.col("id").alias(join_key)).agg(F.min("root").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = lookup_join(edges, _min_neighbours(edges, "root"), ["root"])
    return joined.selectExpr("id", "coalesce(lowest, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges, "id"), ["id"])
    return joined.selectExpr(
        "if(root = lowest, id, root) AS id", "lowest AS root"
    ).distinct()
