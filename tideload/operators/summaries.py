"""Grouped counts and sums over a fact table, maintained incrementally from changed rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideload.sources.tables import Table


@dataclass(frozen=True)
class SummaryTable:
    """An aggregate table with one row per group of fact rows.

    ``count`` names the row count column, and ``sums`` maps each sum column to the fact column it
    totals, ignoring nulls. All other columns are grouping keys, and null is a valid key value.
    Sum exact types only, since floating-point error would accumulate over incremental updates.
    """

    table: Table
    count: str
    sums: Mapping[str, str]

    def __post_init__(self) -> None:
        column_types = self.table.columns
        if float_columns := [
            name for name in self.sums if column_types[name] in ("float", "double")
        ]:
            raise ValueError(
                f"{', '.join(float_columns)} of {self.table.name} cannot be summed exactly"
            )

    @property
    def measures(self) -> list[str]:
        return [self.count, *self.sums]

    @property
    def group(self) -> list[str]:
        return [name for name in self.table.columns if name not in self.measures]

    def of(self, fact_df: DataFrame) -> DataFrame:
        """Compute the summary from the full fact table."""
        return self._add_up(self._signed(fact_df, 1))

    def changes(self, before_df: DataFrame, after_df: DataFrame) -> DataFrame:
        """Compute per-group deltas for replaced fact rows, omitting unchanged groups."""
        deltas_df = self._add_up(
            self._signed(after_df, 1).union(self._signed(before_df, -1))
        )
        return deltas_df.filter(" OR ".join(f"`{name}` != 0" for name in self.measures))

    def apply(self, summary_df: DataFrame, changes: DataFrame) -> DataFrame:
        """Apply deltas from :meth:`changes` to the summary, dropping groups that become empty."""
        return self._add_up(summary_df.unionByName(changes)).filter(
            F.col(self.count) != 0
        )

    def _signed(self, df: DataFrame, sign: int) -> DataFrame:
        signed_amounts = (
            (F.col(column) * sign).alias(name) for name, column in self.sums.items()
        )
        return self.table.conform(
            df.select(*self.group, F.lit(sign).alias(self.count), *signed_amounts)
        )

    def _add_up(self, df: DataFrame) -> DataFrame:
        totals = (F.zeroifnull(F.sum(name)).alias(name) for name in self.measures)
        return self.table.conform(df.groupBy(*self.group).agg(*totals))
