"""SCD Type 2 history: per-key validity periods for the values that a fact table overwrites."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideload.operators.facts import ChangeFeed
from tideload.operators.joins import store
from tideload.operators.ordered import (
    WindowFrame,
    RunningAggregate,
    split_hot_groups,
    with_running_aggregates,
)
from tideload.sources.tables import Clustering, Table


@dataclass(frozen=True)
class HistoryTable:
    """A table called ``name`` with validity periods for a change ``feed``'s ``tracked`` columns.

    Each period covers ``[valid_from, valid_to)``. ``valid_to`` is null for the current period.
    """

    name: str
    feed: ChangeFeed
    tracked: tuple[str, ...]
    max_file_rows: int = Clustering.max_rows

    @property
    def key(self) -> str:
        return self.feed.key

    @property
    def table(self) -> Table:
        types = self.feed.table.columns
        period_columns = dict.fromkeys(
            ("valid_from", "valid_to"), types[self.feed.changed_at]
        )
        tracked_columns = {name: types[name] for name in self.tracked}
        columns = {self.key: types[self.key]} | period_columns | tracked_columns
        clustering = Clustering(self.key, ("valid_from",), self.max_file_rows)
        return Table(self.name, columns, clustering=clustering)

    def states(self, versions: DataFrame) -> DataFrame:
        """Return the tracked values of the highest version for each key and change time."""
        values = F.max_by(F.struct(*self.tracked), self.feed.version).alias("values")
        valid_from = F.col(self.feed.changed_at).alias("valid_from")
        latest = self.feed.usable(versions).groupBy(self.key, valid_from).agg(values)
        return latest.select(self.key, "valid_from", "values.*")

    def periods(self, states: DataFrame) -> DataFrame:
        """Merge each key's consecutive :meth:`states` with equal values (null-safe) into periods.

        Hot keys are split into blocks that run in separate tasks. Period starts and ends are
        computed over the same blocks, so only one shuffle and one sort are needed.
        """
        keys, order_by = [self.key], ["valid_from"]
        blocks = split_hot_groups(store(states), keys, order_by)
        # Pack the values into a struct and drop the original columns to avoid shuffling them twice.
        state = F.struct("valid_from", F.struct(*self.tracked).alias("values"))
        packed = blocks.rows.withColumn("_state", state).drop(*self.tracked)

        previous_state = RunningAggregate(
            "max", F.col("_state"), WindowFrame.BEFORE, rising=True
        )
        with_previous = with_running_aggregates(
            replace(blocks, rows=packed), keys, order_by, _previous=previous_state
        )
        period_starts = with_previous.filter(
            "NOT _previous.values <=> _state.values"
        ).drop("_previous")
        next_start = RunningAggregate(
            "min", F.col("valid_from"), WindowFrame.AFTER, rising=True
        )
        periods = with_running_aggregates(
            replace(blocks, rows=period_starts), keys, order_by, valid_to=next_start
        )
        return self.table.conform(
            periods.select(*keys, "valid_from", "valid_to", "_state.values.*")
        )
