"""Load the raw feed and message logs into date-partitioned tables.

Usable rows are written unchanged, repeats kept, under
`<target>/<log>/status=usable/event_date=<day>/`; unusable rows go to
`status=quarantine` beside them.  One scan and one write per log: the
status is a partition column, not a second pass.  A load reads whole logs, so
it replaces all that an earlier run wrote; nothing stale stays behind.  Rows are
gathered by day before writing, so each day is a few files.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOGS = {"feed": "feed_actions", "messages": "message_actions"}


def usable_feed_row() -> F.Column:
    return (
        F.col("user_id").isNotNull()
        & F.col("time").isNotNull()
        & F.col("action").isin("view", "like")
    )


def usable_message_row() -> F.Column:
    return F.col("user_id").isNotNull() & F.col("time").isNotNull()


def write_log(df: DataFrame, usable: F.Column, path: str) -> None:
    status = F.when(F.coalesce(usable, F.lit(False)), F.lit("usable")).otherwise(F.lit("quarantine"))
    (
        df.withColumn("status", status)
        .withColumn("event_date", F.to_date("time"))
        .hint("rebalance", "event_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("status", "event_date")
        .parquet(path)
    )


def load_counts(spark: SparkSession, log: str, path: str) -> DataFrame:
    """(log, event_date, rows_written, rows_quarantined) read back from the
    partition columns of what was written (no data columns are read)."""
    return (
        spark.read.schema("status string, event_date date").parquet(path)
        .groupBy("event_date")
        .agg(
            F.count_if(F.col("status") == "usable").alias("rows_written"),
            F.count_if(F.col("status") == "quarantine").alias("rows_quarantined"),
        )
        .select(F.lit(log).alias("log"), F.col("event_date").cast("date").alias("event_date"), "rows_written", "rows_quarantined")
    )


def event_log_load(spark: SparkSession, feed: DataFrame, messages: DataFrame, target: str) -> DataFrame:
    """Write both logs split into usable and quarantined rows; return the
    per-log, per-day counts of what was written."""
    feed_path, msg_path = f"{target}/feed", f"{target}/messages"
    # The two logs are independent jobs; submit them together.
    with ThreadPoolExecutor(max_workers=2) as pool:
        done = [
            pool.submit(write_log, feed, usable_feed_row(), feed_path),
            pool.submit(write_log, messages, usable_message_row(), msg_path),
        ]
        for f in done:
            f.result()
    return load_counts(spark, "feed", feed_path).unionByName(load_counts(spark, "messages", msg_path))


# Reference SQL (DuckDB dialect): the per-log, per-day counts of a load.
EVENT_LOG_LOAD_SQL = """
SELECT log, event_date, CAST(sum(ok) AS BIGINT) AS rows_written,
       CAST(count(*) - sum(ok) AS BIGINT) AS rows_quarantined
FROM (SELECT 'feed' AS log, CAST(time AS DATE) AS event_date,
             CASE WHEN user_id IS NOT NULL AND time IS NOT NULL AND action IN ('view', 'like')
                  THEN 1 ELSE 0 END AS ok
      FROM feed_actions
      UNION ALL
      SELECT 'messages', CAST(time AS DATE),
             CASE WHEN user_id IS NOT NULL AND time IS NOT NULL THEN 1 ELSE 0 END
      FROM message_actions)
GROUP BY 1, 2
"""
