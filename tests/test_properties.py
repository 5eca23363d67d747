"""Property test that all load strategies build the same fact table from a change history."""

from datetime import timedelta

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_row_counts
from tests.helpers import InMemoryTables, at
from tideload.insurance import POLICY_FACT, POLICY_FEED, POLICY_LOAD, POLICY_VERSIONS
from tideload.jobs.feed import FeedLoad
from tideload.jobs.incremental import IncrementalLoad
from tideload.jobs.process import Process
from tideload.session import make_scratch_path, run_concurrently
from tideload.sources.tables import ParquetTables
from tideload.sources.warehouse import Warehouse
from tideload.streaming.facts import follow_feed, versioned_fact_table

START = at("2026-03-28 02:30")
DAY = timedelta(days=1)
END = START + 2 * DAY

# Minutes after START, covering both ends of the history and the boundary between its two days.
MINUTE_OFFSETS = [0, 1, 1424, 1425, 1439, 1440, 1441, 2879]

changes = st.tuples(
    st.sampled_from(MINUTE_OFFSETS), st.integers(1, 5), st.none() | st.integers(1, 9)
)


@settings(max_examples=3)
@given(history=st.lists(changes, min_size=12, max_size=30))
def test_all_load_strategies_produce_same_fact_rows(spark, tmp_path_factory, history):
    versions = [
        {"version_id": version_id, "policy_id": key, "agent_id": agent}
        | dict.fromkeys(
            ["changed_at", "committed_at"], START + timedelta(minutes=minutes)
        )
        for version_id, (minutes, key, agent) in enumerate(
            sorted(history, key=lambda row: row[0])
        )
    ]

    def get_sources_as_of(now) -> InMemoryTables:
        current = {
            row["policy_id"]: row for row in versions if row["committed_at"] <= now
        }
        return InMemoryTables(
            spark, policies=list(current.values()), policy_versions=versions
        )

    def create_warehouse(chunk_days: int = 0) -> Warehouse:
        warehouse = Warehouse(spark, make_scratch_path(spark, "warehouse"))
        Process(warehouse, "P").configure(chunk_days, START, first_mark=START)
        return warehouse

    def load_nightly():
        warehouse = create_warehouse()
        for now in (START + DAY, END):
            IncrementalLoad(get_sources_as_of(now), warehouse, POLICY_LOAD, "P").run(
                now
            )
        return warehouse.read(POLICY_FACT.table)

    def load_chunks_with_replay():
        load = IncrementalLoad(
            get_sources_as_of(END), create_warehouse(chunk_days=1), POLICY_LOAD, "P"
        )
        load.load(load.open(END), END)
        assert [run.window.extract_to for run in load.catch_up(END)] == [
            START + DAY,
            END,
        ]
        return load.warehouse.read(POLICY_FACT.table)

    def load_feed():
        warehouse = create_warehouse()
        FeedLoad(
            get_sources_as_of(END), warehouse, POLICY_FEED, POLICY_FACT, (), "P"
        ).run(END)
        return warehouse.read(POLICY_FACT.table)

    def load_stream():
        warehouse = create_warehouse()
        feed_dir = tmp_path_factory.mktemp("feed")
        pq.write_table(
            POLICY_VERSIONS.to_arrow(versions), feed_dir / "policy_versions.parquet"
        )
        stream_df = ParquetTables(spark, str(feed_dir)).stream(POLICY_VERSIONS)
        follow_feed(stream_df, warehouse, POLICY_FEED, POLICY_FACT).awaitTermination()
        return warehouse.read(versioned_fact_table(POLICY_FACT))

    latest_agents = {row["policy_id"]: row["agent_id"] for row in versions}
    for fact_df in run_concurrently(
        spark, load_nightly, load_chunks_with_replay, load_feed, load_stream
    ):
        assert collect_row_counts(fact_df, "policy_id", "agent_id") == dict.fromkeys(
            latest_agents.items(), 1
        )
