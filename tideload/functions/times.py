"""Helpers for timestamps without a time zone.

All warehouse timestamps are ``timestamp_ntz``. Several built-ins (``lit``, ``date_format``,
``timestamp_diff``) convert these values through the session time zone, shifting any that fall in
a daylight-saving gap. The expressions here avoid that conversion.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
MICROS_PER_DAY = timedelta(days=1) // MICROSECOND

# Window lookback before the watermark: the maximum time a change may remain uncommitted.
OVERLAP = timedelta(minutes=15)


def timestamp_sql(value: datetime | None) -> str:
    """Format a naive datetime as a SQL literal."""
    if value is None:
        return "CAST(NULL AS TIMESTAMP_NTZ)"
    if value.tzinfo is not None:
        raise ValueError(
            f"{value} has a time zone; give the sources' wall-clock time instead"
        )
    return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"


def timestamp_literal(value: datetime | None) -> Column:
    """Return a timestamp literal that supports predicate pushdown to file scans."""
    return F.expr(timestamp_sql(value))


def interval_literal(duration: timedelta) -> Column:
    """Return a duration as an interval literal."""
    return F.expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def count_whole_units(amount: Column, unit: Column) -> Column:
    """Divide an integer or an interval by ``unit``, truncating toward zero."""
    return F.call_function("div", amount, unit)


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return count_whole_units(
        timestamp - timestamp_literal(EPOCH), interval_literal(MICROSECOND)
    )


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`to_micros`."""
    return timestamp_literal(EPOCH) + interval_literal(MICROSECOND) * micros


def seconds_between(start: Column, end: Column) -> Column:
    """Return fractional seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return count_whole_units(end - start, interval_literal(MICROSECOND)) / 1e6


def format_timestamp_seconds(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def format_timestamp_micros(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    fraction = F.split_part(timestamp.cast("string"), F.lit("."), F.lit(2))
    return F.concat(
        format_timestamp_seconds(timestamp), F.lit("."), F.rpad(fraction, 6, "0")
    )


@dataclass(frozen=True)
class TimeWindow:
    """The half-open interval ``[extract_from, extract_to)``. Empty if ``extract_to`` is None."""

    extract_from: datetime
    extract_to: datetime | None

    @classmethod
    def since(
        cls, watermark: datetime, upper_bound: datetime, overlap: timedelta = OVERLAP
    ) -> TimeWindow:
        """Return the extraction window for a process that has loaded up to ``watermark``."""
        return cls(watermark - overlap, upper_bound)

    def contains(self, column: str) -> Column:
        """Return whether a timestamp column falls in the window; null for a null timestamp."""
        timestamp = F.col(column)
        return (timestamp >= timestamp_literal(self.extract_from)) & (
            timestamp < timestamp_literal(self.extract_to)
        )

    def touches(self, day: date) -> bool:
        """Return whether a calendar day overlaps the window. A day includes its starting midnight."""
        first_day, last_day = self._days()
        return first_day <= day <= last_day

    def touches_day(self, column: str) -> Column:
        """Return the :meth:`touches` predicate for a date column, allowing partition pruning."""
        first_day, last_day = (F.expr(f"DATE '{day}'") for day in self._days())
        return F.col(column).between(first_day, last_day)

    def _days(self) -> tuple[date, date]:
        if self.extract_to is None or self.extract_to <= self.extract_from:
            return date.max, date.min
        return self.extract_from.date(), (self.extract_to - MICROSECOND).date()
