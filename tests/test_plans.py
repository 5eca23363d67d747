"""Compare every plan that has an exact result against its DuckDB reference query."""

import importlib
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from tests.helpers import configured
from tests.odd_tables import (
    generate_edge_case_tables,
    drop_far_future_completions,
    write_tables,
)
from tideload.plans.catalog import get_all_plans
from tideload.plans.streams import stream_day_deadlines

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_reference_sql(plan) -> str | None:
    return getattr(
        importlib.import_module(f"{plan.__module__}_sql"), plan.__name__.upper(), None
    )


EXACT_PLANS = {
    name: plan for name, plan in get_all_plans().items() if get_reference_sql(plan)
}


@pytest.fixture(scope="module")
def calendar_dir(tmp_path_factory) -> str:
    return write_tables(
        drop_far_future_completions(generate_edge_case_tables(seed=1)),
        tmp_path_factory.mktemp("days"),
    )


@pytest.fixture(
    scope="module", params=["ordinary", "odd", "odd without broadcasts", "empty"]
)
def comparisons(
    request, spark, data_dir, odd_dir, empty_dir, calendar_dir
) -> dict[str, Future]:
    """Run all plan comparisons on one dataset. The jobs are small, so they run concurrently."""
    dataset_dir, settings = {
        "ordinary": (str(data_dir / "sf0.01"), {}),
        "odd": (odd_dir, {}),
        "odd without broadcasts": (odd_dir, NO_BROADCASTS),
        "empty": (empty_dir, {}),
    }[request.param]

    def compare(plan) -> None:
        input_dir = (
            calendar_dir
            if (plan, dataset_dir) == (stream_day_deadlines, odd_dir)
            else dataset_dir
        )
        assert_matches_sql(plan(spark, input_dir), get_reference_sql(plan), input_dir)

    with configured(spark, settings), ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(compare, plan) for name, plan in EXACT_PLANS.items()}


@pytest.mark.parametrize("name", EXACT_PLANS)
def test_plan_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_only_approximate_plans_lack_reference_sql():
    missing_sql = [
        name
        for name in get_all_plans()
        if name not in EXACT_PLANS and "approx_" not in name
    ]
    assert missing_sql == ["refresh_stored_statistics"]
