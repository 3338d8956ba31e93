"""Delivery of the daily KPI report and the dashboard refresh."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions import action_count, day, month_name, month_start, week_start
from feedlens.operators import audience, lifecycle
from feedlens.operators.report import kpi_report, kpi_window
from feedlens.plans.workspace import ensure_checkpoint_dir


def daily_kpi_report(spark: SparkSession, feed: DataFrame, as_of, outbox: str, days: int = 7) -> DataFrame:
    """Build the report row for as_of and write it to the outbox folder.

    Every run adds its own `run=<id>` folder to the outbox, holding one row
    (report_date, text, series), or nothing when the window is empty.  No
    images are produced; the series carries the data the charts showed.
    Returns the row this run delivered.
    """
    path = f"{outbox}/run={uuid.uuid4().hex[:12]}"
    kpi_report(kpi_window(feed, as_of, days)).coalesce(1).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def dashboard_refresh(
    spark: SparkSession,
    feed: DataFrame,
    target: str,
    as_of,
    cohort_date,
    k: int = 5,
    parallel_writes: int = 4,
) -> DataFrame:
    """Recompute every dashboard dataset and write each under `target/<name>`,
    replacing the one of an earlier refresh.

    The raw log is reduced once to one row per (user, source, day) with that
    day's likes and views; that table is checkpointed and feeds the active
    user counts, daily activity, weekly flow and retention, so the raw log is
    scanned twice in all (once more for the per-post ranking) rather than
    once per dataset.  Returns (dataset, rows) for what was written.
    """
    ensure_checkpoint_dir(spark)
    activity = (
        feed.groupBy("user_id", "source", day("time").alias("date"))
        .agg(action_count("like").alias("likes"), action_count("view").alias("views"))
        .checkpoint()
    )
    as_feed = activity.select("user_id", "source", F.col("date").cast("timestamp_ntz").alias("time"))
    datasets = {
        "dau": activity.groupBy("date").agg(F.count_distinct("user_id").alias("users")),
        "wau": activity.groupBy(week_start("date").alias("week")).agg(F.count_distinct("user_id").alias("users")),
        "mau": activity.groupBy(month_start("date").alias("month"))
        .agg(F.count_distinct("user_id").alias("users"))
        .withColumn("month_name", month_name("month")),
        "daily_activity": activity.groupBy("date").agg(
            F.sum("likes").alias("likes"), F.sum("views").alias("views")
        ),
        "top_posts": audience.top_posts(feed, k),
        "user_flow": lifecycle.weekly_user_flow(as_feed, as_of),
        "retention": lifecycle.source_retention(as_feed, cohort_date),
    }
    def write(item) -> str:
        name, df = item
        df.write.mode("overwrite").parquet(f"{target}/{name}")
        return name

    # The datasets are independent jobs; submitting them from a few threads
    # lets Spark's scheduler run the small ones side by side.
    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        written = list(pool.map(write, datasets.items()))
    counts = None
    for name in written:
        c = spark.read.parquet(f"{target}/{name}").agg(F.count("*").alias("rows"))
        c = c.select(F.lit(name).alias("dataset"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts
