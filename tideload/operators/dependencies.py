"""Transitive analysis of the process dependency graph, which may contain cycles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideload.functions.times import from_micros, to_micros
from tideload.operators.joins import (
    SizedFrame,
    lookup_join,
    measure_size,
    prefilter_by_keys,
    store,
)
from tideload.sources.schemas import COMPLETED


def dependency_edges(completions: DataFrame) -> DataFrame:
    """Return distinct ``(waiter, awaited)`` edges, dropping self-loops as they have no effect."""
    links = completions.selectExpr(
        "waiting_process AS waiter", "finished_process AS awaited"
    )
    return links.filter("waiter <> awaited").distinct()


def blocked_processes(links: DataFrame, control: DataFrame) -> DataFrame:
    """Return each process that is incomplete or depends on one, with its nearest blocker."""
    incomplete = control.filter(F.col("process_status") != COMPLETED)
    nearest = find_min_cost_origins(
        links, incomplete.selectExpr("process_name", "0L AS cost"), 1
    )
    return nearest.selectExpr(
        "process_name", "CAST(cost AS INT) AS hops", "origin AS blocker"
    )


def effective_watermarks(links: DataFrame, control: DataFrame) -> DataFrame:
    """Return each process's watermark and the minimum across it and all upstream processes."""
    watermarks = control.select(
        "process_name", to_micros(F.col("last_success_run")).alias("cost")
    )
    return control.join(
        find_min_cost_origins(links, watermarks, 0), "process_name"
    ).select(
        "process_name",
        F.col("last_success_run").alias("own_mark"),
        from_micros(F.col("cost")).alias("effective_mark"),
        F.col("origin").alias("limited_by"),
    )


def find_min_cost_origins(
    links: DataFrame, origins: DataFrame, link_cost: int
) -> DataFrame:
    """Return the lowest-cost origin and its cost for each process that can reach an origin.

    ``origins`` has a ``process_name`` and an initial ``cost``. Each edge on the path adds
    ``link_cost``. Ties are broken by origin name, ascending.

    Each iteration propagates the best result from dependencies to their dependents, until
    convergence. Each process also tracks one shortcut whose length doubles every iteration
    (pointer jumping), so a chain of length n takes O(log n) iterations. Shortcuts represent
    real paths, so they speed up convergence without affecting the result.
    """
    links = store(links).rows
    state = store(_initial_state(links, origins))
    steps_until_reset = 0
    while True:
        state = store(
            _next_state(links, state, link_cost, new_shortcuts=steps_until_reset == 0),
            improved=F.count_if("improved"),
            shortcuts=F.count("shortcut"),
        )
        if not state.metrics["improved"]:
            return state.rows.filter("best IS NOT NULL").select(
                "process_name", "best.*"
            )
        # Reset the shortcuts once none remain or they exceed the longest possible path.
        steps_until_reset = (
            steps_until_reset - 1 if steps_until_reset else state.count.bit_length()
        )
        if not state.metrics["shortcuts"]:
            steps_until_reset = 0


def _initial_state(links: DataFrame, origins: DataFrame) -> DataFrame:
    """Build one row per process. ``fan_in`` is its in-degree, or null if it has no dependencies."""
    endpoints = links.selectExpr(
        "stack(2, waiter, true, awaited, false) AS (process_name, waits)"
    )
    initial_costs = origins.selectExpr(
        "process_name", "struct(cost, process_name AS origin) AS best"
    )
    return (
        initial_costs.unionByName(endpoints, allowMissingColumns=True)
        .groupBy("process_name")
        .agg(
            F.expr("min(best) AS best"),
            F.expr("if(bool_or(waits), count_if(NOT waits), NULL) AS fan_in"),
        )
        .selectExpr("*", "true AS improved")
    )


def _next_state(
    links: DataFrame, state: SizedFrame, link_cost: int, new_shortcuts: bool
) -> DataFrame:
    edges = links.selectExpr(
        "waiter", "awaited AS process_name", "1L AS span", "false AS jumps"
    )
    if new_shortcuts:
        # Prefer the dependency with the lowest fan-in, which is most likely to continue a chain.
        shortcut = _shortcut("fan_in IS NOT NULL", "fan_in", "process_name", "span")
    else:
        if not state.fits_broadcast:
            # Only edges to a just-improved process propagate updates, so avoid shuffling the rest.
            edges = prefilter_by_keys(
                edges,
                measure_size(state.rows.filter("improved").select("process_name")),
            )
        with_shortcuts = state.rows.filter("shortcut IS NOT NULL")
        shortcut_edges = with_shortcuts.selectExpr(
            "process_name", "shortcut.to", "shortcut.span", "true"
        )
        edges = edges.select("waiter", "process_name", "span", "jumps").union(
            shortcut_edges
        )
        can_extend = "jumps AND shortcut IS NOT NULL"
        shortcut = _shortcut(can_extend, "0L", "shortcut.to", "span + shortcut.span")

    candidate_sql = (
        f"struct(best.cost + span * {link_cost} AS cost, best.origin AS origin)"
    )
    candidates = (
        lookup_join(edges, state, ["process_name"], "inner")
        .select(
            F.expr("waiter AS process_name"),
            F.expr(
                f"if(best IS NOT NULL AND (improved OR jumps), {candidate_sql}, NULL) AS offer"
            ),
            shortcut,
        )
        .filter("offer IS NOT NULL OR shortcut IS NOT NULL")
    )
    return (
        state.rows.select("process_name", "best", "fan_in")
        .unionByName(candidates, allowMissingColumns=True)
        .groupBy("process_name")
        .agg(
            F.expr("least(min(best), min(offer)) AS best"),
            F.expr("min(fan_in) AS fan_in"),
            F.expr("NOT least(min(best), min(offer)) <=> min(best) AS improved"),
            F.expr("min(shortcut) AS shortcut"),
        )
    )


def _shortcut(condition: str, preference: str, target: str, span: str) -> Column:
    fields = f"{preference} AS preference, {target} AS `to`, {span} AS span"
    return F.expr(f"if({condition}, struct({fields}), NULL) AS shortcut")
