"""Sets of UTC days and predicates that restrict a table scan to those days."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, unix_date

from shoptally.functions.calendar import (
    DAY_SECONDS,
    EPOCH,
    day_number,
    partition_for_day,
)


@dataclass(frozen=True)
class DaySet:
    """A set of UTC days, stored as epoch days to handle out-of-range dates from faulty clocks.

    Its size is bounded by the number of calendar days, regardless of event volume. Predicates
    compare against literals, so Spark can apply partition pruning and row-group skipping.
    """

    numbers: frozenset[int]

    @classmethod
    def between(cls, start_date: date, end_date: date) -> DaySet:
        """Return the days from ``start_date`` to ``end_date``, inclusive."""
        if start_date > end_date:
            raise ValueError(
                f"the first date {start_date} lies after the last date {end_date}"
            )
        return cls(frozenset(range(day_number(start_date), day_number(end_date) + 1)))

    @classmethod
    def only(cls, day: date) -> DaySet:
        return cls.between(day, day)

    @classmethod
    def of(cls, df: DataFrame, date_col: Column | str) -> DaySet:
        """Collect the distinct non-null dates in ``df``. Triggers a Spark job."""
        rows = df.select(unix_date(date_col)).distinct().collect()
        return cls(frozenset(day for (day,) in rows if day is not None))

    def __bool__(self) -> bool:
        return bool(self.numbers)

    def __or__(self, other: DaySet) -> DaySet:
        return DaySet(self.numbers | other.numbers)

    def __sub__(self, other: DaySet) -> DaySet:
        return DaySet(self.numbers - other.numbers)

    def widened(self, before: int = 0, after: int = 0) -> DaySet:
        """Return this set padded with the given number of days before and after each day."""
        offsets = range(-before, after + 1)
        return DaySet(
            frozenset(day + offset for day in self.numbers for offset in offsets)
        )

    def dates(self) -> list[date]:
        return [EPOCH + timedelta(days=day) for day in sorted(self.numbers)]

    def weeks(self) -> list[tuple[int, int]]:
        """Return the (year, week) partitions containing these days."""
        return sorted({partition_for_day(day) for day in self.numbers})

    def contain_date(self, date_col: str) -> Column:
        """Build a predicate matching dates in this set."""
        return _any_of(
            f"{date_col} >= date_from_unix_date({start}) AND {date_col} < date_from_unix_date({end})"
            for start, end in self._stretches()
        )

    def contain_instant(self, timestamp_col: str) -> Column:
        """Build a predicate matching timestamps that fall on these days."""
        return self.overlap(timestamp_col, timestamp_col)

    def contain_event(self) -> Column:
        """Build a predicate matching stored events on these days by partition and event time."""
        return in_weeks(self.weeks()) & self.contain_instant("event_time")

    def overlap(self, start_col: str, end_col: str) -> Column:
        """Build a predicate matching timestamp intervals that overlap any of these days."""
        return _any_of(
            f"{end_col} >= timestamp_seconds({start * DAY_SECONDS})"
            f" AND {start_col} < timestamp_seconds({end * DAY_SECONDS})"
            for start, end in self._stretches()
        )

    def _stretches(self) -> Iterable[tuple[int, int]]:
        """Return contiguous ranges of epoch days as half-open ``[start, end)`` intervals."""
        starts = sorted(day for day in self.numbers if day - 1 not in self.numbers)
        ends = sorted(day + 1 for day in self.numbers if day + 1 not in self.numbers)
        return zip(starts, ends)


def in_weeks(weeks: Iterable[tuple[int, int]]) -> Column:
    """Build a predicate matching the given (year, week) partitions."""
    return _any_of(f"year = {year} AND week = {week}" for year, week in weeks)


def _any_of(conditions: Iterable[str]) -> Column:
    # Spark parses a long OR into a balanced tree; chained columns would nest once per term.
    return expr(" OR ".join(f"({condition})" for condition in conditions) or "false")
