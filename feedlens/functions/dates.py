"""Date arithmetic on Python dates and day-range predicates on timestamps.

Day filters are written as half-open timestamp ranges so that Spark pushes
them into the Parquet scan as plain comparisons on the time column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def monday_of(value: dt.date | str) -> dt.date:
    d = as_date(value)
    return d - dt.timedelta(days=d.weekday())


def _midnight(d: dt.date) -> Column:
    return F.lit(dt.datetime(d.year, d.month, d.day)).cast("timestamp_ntz")


def on_days(ts: str | Column, first: dt.date | str, last: dt.date | str) -> Column:
    """True when the timestamp's calendar day lies in [first, last]."""
    c = F.col(ts) if isinstance(ts, str) else ts
    lo, hi = as_date(first), as_date(last) + dt.timedelta(days=1)
    return (c >= _midnight(lo)) & (c < _midnight(hi))


def on_day(ts: str | Column, d: dt.date | str) -> Column:
    return on_days(ts, d, d)


def runs_of_events(ts: str, silence: str) -> Column:
    """A window per run of events that lie less than `silence` apart.

    Spark's session windows still join events exactly as far apart as their gap,
    so the gap is a microsecond shorter.
    """
    return F.session_window(ts, f"{silence} -1 microseconds")


def up_to_day(ts: str | Column, last: dt.date | str) -> Column:
    """True when the timestamp's calendar day is on or before `last`."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return c < _midnight(as_date(last) + dt.timedelta(days=1))


def restrict_days(df, first: dt.date | str, last: dt.date | str, ts: str = "time"):
    """Rows whose timestamp falls on a day in [first, last].

    When the frame also carries a day partition column (`event_date`, as the
    loaded logs do), the same bounds are put on it, so Spark prunes whole
    day folders instead of scanning them.
    """
    out = df.where(on_days(ts, first, last))
    if "event_date" in df.columns:
        out = out.where(F.col("event_date").between(F.lit(as_date(first)), F.lit(as_date(last))))
    return out


def restrict_up_to(df, last: dt.date | str, ts: str = "time"):
    """Rows whose timestamp's day is on or before `last` (partition-pruned when possible)."""
    out = df.where(up_to_day(ts, last))
    if "event_date" in df.columns:
        out = out.where(F.col("event_date") <= F.lit(as_date(last)))
    return out
