"""Users of the trailing days, for every day, from small stored sketches.

An exact count of a trailing month reads each event once for every day that it
counts towards. Here each load turns its events into one sketch of fixed size per
day, and sketches merge: the numbers of any later day need no event again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import day

#: Sketches of 2^14 registers are off by less than one percent in two of three cases.
LOG2_REGISTERS = 14
SPANS = (1, 7, 28)


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """(date, sketch): the users of each day as a mergeable HyperLogLog sketch."""
    return (
        events.where(F.col("time").isNotNull()).groupBy(day("time").alias("date"))
        .agg(F.hll_sketch_agg("user_id", LOG2_REGISTERS).alias("sketch"))
    )


def rolling_active_users(sketches: DataFrame, spans: Iterable[int] = SPANS) -> DataFrame:
    """Per day, about how many users were active on the last n days, itself included.

    `sketches` may have several rows for a day, such as one for each load. Days
    without events have a row if one of the trailing days has any; there is none
    after the last day.
    """
    spans = list(spans)
    last = F.lit(sketches.agg(F.max("date")).first()[0]).cast("date")
    counted = (
        sketches.select("date", "sketch", F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("age"))
        .select(F.date_add("date", F.col("age")).alias("date"), "age", "sketch")
        .where(F.col("date") <= last)
    )

    def users(span: int) -> F.Column:
        merged = F.hll_union_agg(F.when(F.col("age") < span, F.col("sketch")))
        return F.coalesce(F.hll_sketch_estimate(merged), F.lit(0)).cast("bigint").alias(f"users_{span}d")

    return counted.groupBy("date").agg(*map(users, spans))
