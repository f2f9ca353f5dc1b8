"""Load scopes: all rows, a half-open time interval, or the day before a run date.

A scope turns into a predicate on a parsed time column. Interval bounds are
compared as ``start <= t < end`` so adjacent intervals neither overlap nor
leave gaps; a NULL time is out of every interval scope and in the full scope.
Literal bounds on a stored timestamp column let Spark push both bounds into
the Parquet or JDBC scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from roastery.functions.times import as_date, as_datetime, day_bounds


@dataclass(frozen=True)
class Scope:
    """Which rows a load takes: ``full``, ``interval`` [start, end) or one ``day``."""

    kind: str = "full"
    start: dt.datetime | None = None
    end: dt.datetime | None = None

    @staticmethod
    def full() -> "Scope":
        return Scope("full")

    @staticmethod
    def interval(start: str | dt.datetime, end: str | dt.datetime) -> "Scope":
        s, e = as_datetime(start), as_datetime(end)
        if e <= s:
            raise ValueError(f"empty interval: {s} .. {e}")
        return Scope("interval", s, e)

    @staticmethod
    def day(day: str | dt.date) -> "Scope":
        return Scope.days_between(day, day)

    @staticmethod
    def days_between(first: str | dt.date, last: str | dt.date) -> "Scope":
        """Whole UTC days ``first`` to ``last``, both included."""
        lo, hi = as_date(first), as_date(last)
        if hi < lo:
            raise ValueError(f"empty day range: {lo} .. {hi}")
        return Scope("day", day_bounds(lo)[0], day_bounds(hi)[1])

    @staticmethod
    def previous_day(as_of: str | dt.date | None = None) -> "Scope":
        """The day before ``as_of`` (today in UTC when not given), resolved once."""
        return Scope.day(as_date(as_of) - dt.timedelta(days=1))

    @property
    def is_full(self) -> bool:
        return self.kind == "full"

    @property
    def days(self) -> list[dt.date]:
        """The whole UTC days this scope covers; only day scopes cover whole days."""
        if self.kind != "day":
            raise ValueError("only a day scope covers whole days")
        n = (self.end - self.start).days
        return [self.start.date() + dt.timedelta(days=i) for i in range(n)]

    def predicate(self, t: str | Column) -> Column:
        """Row filter on a parsed (timestamp) time column."""
        t = F.col(t) if isinstance(t, str) else t
        if self.is_full:
            return F.lit(True)
        return (t >= F.lit(self.start)) & (t < F.lit(self.end))
