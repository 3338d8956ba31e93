"""Loads of the daily segment summary into its date-partitioned table.

* `daily_segment_load`: the daily ETL; replaces the summarised day, clearing
  it when the day has no activity, so reruns and retries are harmless.
* `segment_summary_append`: the legacy load, which only appends; a retried
  run stores the day twice.
* `segment_history_upsert`: merges one fresh day into an existing history
  table, keeping every other day exactly as stored.
* `segment_backfill`: loads a range of days, recording each finished day in a
  progress log so a restarted job skips it.

Each fresh summary is checkpointed (to the session's shared checkpoint
folder) before it is written, which cuts its lineage back to the raw logs:
a lost executor during the write recomputes from the checkpoint, not from
the logs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.dates import as_date
from feedlens.operators.segments import segment_summary, segment_summary_range, yesterday
from feedlens.plans.workspace import ensure_checkpoint_dir, path_exists
from feedlens.sources.summary_table import (
    append_summary,
    create_summary_table,
    read_summary,
    replace_days,
)


def _fresh(spark: SparkSession, df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return df.checkpoint()


def daily_segment_load(
    spark: SparkSession,
    feed: DataFrame,
    messages: DataFrame,
    as_of,
    table: str,
    location: str | None = None,
) -> DataFrame:
    """Summarise as_of - 1 and make it the table's rows for that day.

    Returns the table's rows for that day after the load.
    """
    d = yesterday(as_of)
    create_summary_table(spark, table, location)
    replace_days(spark, _fresh(spark, segment_summary(feed, messages, as_of)), table, [d])
    return read_summary(spark, table).where(F.col("event_date") == F.lit(d))


def segment_summary_append(
    spark: SparkSession,
    feed: DataFrame,
    messages: DataFrame,
    as_of,
    table: str,
    location: str | None = None,
) -> DataFrame:
    """Append the summary of as_of - 1 without removing anything.

    Returns the table's rows for that day after the append.
    """
    d = yesterday(as_of)
    create_summary_table(spark, table, location)
    append_summary(spark, segment_summary(feed, messages, as_of), table)
    return read_summary(spark, table).where(F.col("event_date") == F.lit(d))


def segment_history_upsert(
    spark: SparkSession, feed: DataFrame, messages: DataFrame, as_of, table: str
) -> DataFrame:
    """Replace day as_of - 1 of an existing summary table with a fresh summary.

    Stale and repeated stored rows of that day go; every other day keeps its
    rows, repeats included.  Returns the whole merged table.
    """
    d = yesterday(as_of)
    replace_days(spark, _fresh(spark, segment_summary(feed, messages, as_of)), table, [d])
    return read_summary(spark, table)


def _days(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def completed_days(spark: SparkSession, progress_path: str) -> set[dt.date]:
    """Days a backfill has recorded as finished (a small log, one row per day)."""
    if not path_exists(spark, progress_path):
        return set()
    return {r[0] for r in spark.read.parquet(progress_path).select("event_date").distinct().collect()}


def segment_backfill(
    spark: SparkSession,
    feed: DataFrame,
    messages: DataFrame,
    first,
    last,
    table: str,
    progress_path: str,
    location: str | None = None,
    days_per_job: int = 31,
) -> DataFrame:
    """Load the segment summary of every day in [first, last].

    Pending days are summarised `days_per_job` at a time in one pass over
    the logs (grouping by day).  Their folders are replaced one by one, and
    the finished days are then recorded.  A job stopped anywhere and started again
    redoes no recorded day, and no day is ever stored twice.
    Returns the table's rows for the range.
    """
    lo, hi = as_date(first), as_date(last)
    create_summary_table(spark, table, location)
    done = completed_days(spark, progress_path)
    pending = [d for d in _days(lo, hi) if d not in done]
    for i in range(0, len(pending), days_per_job):
        chunk = pending[i : i + days_per_job]
        fresh = segment_summary_range(feed, messages, chunk[0], chunk[-1]).where(
            F.col("event_date").isin(chunk)
        )
        replace_days(spark, _fresh(spark, fresh), table, chunk)
        finished = spark.createDataFrame([(d,) for d in chunk], "event_date date")
        finished.coalesce(1).write.mode("append").parquet(progress_path)
    return read_summary(spark, table).where(F.col("event_date").between(F.lit(lo), F.lit(hi)))
