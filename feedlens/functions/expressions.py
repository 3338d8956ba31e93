"""Scalar column expressions of the analytics jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands of the audience breakdown, youngest first: (label, lowest age, highest age).
# Labels are Russian, as the dashboard shows them: children, teens, youth, adults, seniors.
AGE_BANDS = [
    ("дети", None, 13),
    ("подростки", 14, 20),
    ("молодежь", 21, 34),
    ("взрослые", 35, 59),
    ("пожилые", 60, None),
]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day(ts: str | Column = "time") -> Column:
    """Calendar day of a timestamp (no zone conversion for TIMESTAMP_NTZ)."""
    return F.to_date(_col(ts))


def week_start(d: str | Column) -> Column:
    """The Monday on or before a date."""
    return F.trunc(_col(d), "week")


def month_start(d: str | Column) -> Column:
    """The first day of the date's calendar month."""
    return F.trunc(_col(d), "month")


def month_name(d: str | Column) -> Column:
    """Full English month name, capitalised ('March')."""
    return F.date_format(_col(d), "MMMM")


def age_group(age: str | Column = "age") -> Column:
    """Age band label; NULL age stays NULL.  Bounds are inclusive."""
    a = _col(age)
    expr = None
    for label, low, high in AGE_BANDS:
        cond = None
        if low is not None:
            cond = a >= low
        if high is not None:
            cond = (a <= high) if cond is None else (cond & (a <= high))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def action_count(name: str, action: str | Column = "action") -> Column:
    """Rows whose action equals `name` exactly; NULL actions count in no bucket."""
    return F.count_if(_col(action) == F.lit(name))


def ctr(likes: str | Column = "likes", views: str | Column = "views") -> Column:
    """likes / views as a double; NULL when there are no views."""
    return F.try_divide(_col(likes).cast("double"), _col(views).cast("double"))


def gender_label(max_gender: str | Column) -> Column:
    """'male' when the maximum recorded gender is 1, else 'female' (also for NULL)."""
    return F.when(_col(max_gender) == 1, F.lit("male")).otherwise(F.lit("female"))


def url_file_name(url: str | Column) -> Column:
    """Text after the last '/', query string included; empty when the URL ends in '/'."""
    return F.substring_index(_col(url), "/", -1)


def percent_text(ratio: str | Column) -> Column:
    """ratio x 100, rounded half-to-even to four decimals, printed with four
    decimals and a percent sign; NULL stays NULL."""
    r = _col(ratio)
    pct = F.bround(r.cast("double") * F.lit(100.0), 4)
    return F.when(r.isNotNull(), F.format_string("%.4f%%", pct))
