"""Tests for the readiness rule and the process dependency graph."""

import random
from datetime import date

import pytest

from tests.comparing import collect_row_counts
from tests.helpers import InMemoryTables, at, create_df
from tideload.insurance import COMPLETIONS, MART_READINESS
from tideload.jobs.readiness import should_run
from tideload.operators import dependencies
from tideload.sources.tables import ParquetTables

DAY = date(2026, 4, 16)
EDGE_COLUMNS = {"waiter": "string", "awaited": "string"}
ORIGIN_COLUMNS = {"process_name": "string", "cost": "bigint"}


@pytest.mark.parametrize(
    ("required", "trigger", "consumer", "flag"),
    [
        ("16 08:00", "16 09:00", None, "T"),
        ("16 00:00", "16 09:00", "16 08:30", "T"),
        ("16 08:00", "16 09:00", "17 00:00", "T"),
        ("16 08:00", "16 09:00", "16 09:00", "N"),
        ("16 11:00", "16 09:00", "16 10:00", "N"),
        ("15 23:59", "16 09:00", None, "N"),
        ("16 08:00", None, None, "N"),
        (None, None, None, "N"),
    ],
)
def test_should_run(spark, required, trigger, consumer, flag):
    finish_times = {
        "HOURLY_FEED": required,
        "CORE_EXPORT": trigger,
        "MART_BUILD": consumer,
    }
    rows = [
        {
            "waiting_process": "W",
            "finished_process": name,
            "finished_at": at(f"2026-04-{time}"),
        }
        for name, time in finish_times.items()
        if time
    ]
    tables = InMemoryTables(spark, completions=rows)
    assert should_run(tables, COMPLETIONS, MART_READINESS, "W", DAY) == flag


def test_unreadable_completions_return_flag_b(spark, tmp_path):
    # Deliberately write an invalid Parquet file.
    (tmp_path / "completions.parquet").write_text("made up for the test")
    tables = ParquetTables(spark, str(tmp_path))
    assert should_run(tables, COMPLETIONS, MART_READINESS, "W", DAY) == "B"


def compute_reference_shortest_paths(edges: list, origins: list, link_cost: int) -> set:
    shortest = {name: (cost, name) for name, cost in origins}
    for _ in edges:
        for downstream, upstream in edges:
            if upstream in shortest:
                candidate = (shortest[upstream][0] + link_cost, shortest[upstream][1])
                shortest[downstream] = min(
                    candidate, shortest.get(downstream, candidate)
                )
    return {(name, *cost_and_origin) for name, cost_and_origin in shortest.items()}


def compute_spark_shortest_paths(
    spark, edges: list, origins: list, link_cost: int
) -> set:
    result_df = dependencies.find_min_cost_origins(
        create_df(spark, EDGE_COLUMNS, edges),
        create_df(spark, ORIGIN_COLUMNS, origins),
        link_cost,
    )
    return set(collect_row_counts(result_df))


@pytest.mark.parametrize("link_cost", [0, 1])
def test_shortest_paths_on_disjoint_random_graphs_match_reference(spark, link_cost):
    all_edges, all_origins, expected = [], [], set()
    for seed in range(40):
        rng, nodes = random.Random(seed), [f"{seed}/P{i}" for i in range(40)]
        edges = sorted(
            {(rng.choice(nodes), rng.choice(nodes)) for _ in range(35 + seed)}
        )
        origins = [
            (node, rng.randrange(-2, 2)) for node in rng.sample(nodes, 1 + seed // 5)
        ]
        all_edges += edges
        all_origins += origins
        expected |= compute_reference_shortest_paths(edges, origins, link_cost)
    assert (
        compute_spark_shortest_paths(spark, all_edges, all_origins, link_cost)
        == expected
    )


def test_long_chain_with_hubs_and_cycle_converges_in_few_iterations(spark, monkeypatch):
    chain_edges = [(f"P{i}", f"P{i + 1}") for i in range(1000)]
    hub_edges = [(node, hub) for node, _ in chain_edges for hub in ("FEED", "HUB")] + [
        ("HUB", "FEED")
    ]
    store_calls = []
    original_store = dependencies.store
    monkeypatch.setattr(
        dependencies,
        "store",
        lambda *args, **kwargs: store_calls.append(1)
        or original_store(*args, **kwargs),
    )

    actual = compute_spark_shortest_paths(
        spark,
        [*chain_edges, *hub_edges, ("P1000", "P500")],
        [("P1000", 0)],
        link_cost=1,
    )
    assert actual == {(f"P{i}", 1000 - i, "P1000") for i in range(1001)}
    assert len(store_calls) < 20
