"""Users who fall silent, kept current while feed events stream in.

Each micro-batch is reduced to stretches of activity: per user, the first and the
last event of every run of events without a long silence. They are written to a
folder of the batch, which a repeated batch overwrites. Lapses are the silences
between all stretches so far, so a late event corrects those already
reported: it can cancel, move or split them. A user has at most one stretch per
week and batch, and `merge_stretches` joins those of many batches into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.functions.dates import runs_of_events
from feedlens.plans.workspace import path_exists
from feedlens.schemas import FEED_ACTIONS
from feedlens.streaming.jobs import read_log_stream

SILENCE = "7 days"
STRETCHES = "user_id bigint, started timestamp_ntz, ended timestamp_ntz, batch_id bigint"


def stretches(feed: DataFrame, silence: str = SILENCE) -> DataFrame:
    return (
        feed.groupBy("user_id", runs_of_events("time", silence))
        .agg(F.min("time").alias("started"), F.max("time").alias("ended")).drop("session_window")
    )


def stream_lapsed_users(
    spark: SparkSession, feed_path: str, output: str, checkpoint: str, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    def land(batch: DataFrame, batch_id: int) -> None:
        stretches(batch).write.mode("overwrite").parquet(f"{output}/stretches/batch_id={batch_id}")

    feed = read_log_stream(spark, feed_path, FEED_ACTIONS, max_files_per_trigger).select("user_id", "time")
    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(land)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_stretches(spark: SparkSession, output: str, last: int | None = None) -> DataFrame:
    """The newest merged stretches and those of the batches after them, up to batch `last`."""
    landed = spark.read.schema(STRETCHES).parquet(f"{output}/stretches")
    if last is not None:
        landed = landed.where(F.col("batch_id") <= last)
    if path_exists(spark, f"{output}/merged"):
        merged = spark.read.schema(STRETCHES.replace("batch_id", "upto")).parquet(f"{output}/merged")
        upto = merged.agg(F.max("upto")).first()[0]
        landed = landed.where(F.col("batch_id") > upto).drop("batch_id").unionByName(merged.where(F.col("upto") == upto).drop("upto"))
    return landed.select("user_id", "started", "ended")


def _with_silence(rows: DataFrame, silence: str) -> DataFrame:
    """Stretches with the latest event before each, and whether it was long before."""
    earlier = Window.partitionBy("user_id").orderBy("started", "ended").rowsBetween(Window.unboundedPreceding, -1)
    seen = rows.withColumn("last_seen", F.max("ended").over(earlier))
    return seen.withColumn("returned", F.col("started") >= F.col("last_seen") + F.expr(f"INTERVAL {silence}"))


def merge_stretches(spark: SparkSession, output: str, silence: str = SILENCE) -> int | None:
    """Join the stretches of all batches so far, so that later reads stay short.
    Nothing is deleted. Returns the last batch that is included."""
    last = spark.read.schema(STRETCHES).parquet(f"{output}/stretches").agg(F.max("batch_id")).first()[0]
    if last is None or path_exists(spark, f"{output}/merged/upto={last}"):
        return last
    so_far = Window.partitionBy("user_id").orderBy("started", "ended").rowsBetween(Window.unboundedPreceding, 0)
    numbered = _with_silence(current_stretches(spark, output, last), silence).withColumn("stretch", F.count_if("returned").over(so_far))
    joined = numbered.groupBy("user_id", "stretch").agg(F.min("started").alias("started"), F.max("ended").alias("ended"))
    joined.drop("stretch").write.parquet(f"{output}/merged/upto={last}")
    return last


def lapsed_users(spark: SparkSession, output: str, silence: str = SILENCE) -> DataFrame:
    """(user_id, last_seen, returned_at) per lapse, as of the latest event of any user."""
    rows = current_stretches(spark, output)
    latest = F.lit(rows.agg(F.max("ended")).first()[0]).cast("timestamp_ntz")
    returned = _with_silence(rows, silence).where("returned").select("user_id", "last_seen", F.col("started").alias("returned_at"))
    silent = (
        rows.groupBy("user_id").agg(F.max("ended").alias("last_seen"))
        .where(F.col("last_seen") <= latest - F.expr(f"INTERVAL {silence}"))
        .select("user_id", "last_seen", F.lit(None).cast("timestamp_ntz").alias("returned_at"))
    )
    return returned.unionByName(silent)


# Reference SQL (DuckDB dialect).
LAPSED_USERS_SQL = """
WITH seen AS (SELECT DISTINCT user_id, time FROM feed_actions),
followed AS (SELECT user_id, time AS last_seen, lead(time) OVER (PARTITION BY user_id ORDER BY time) AS returned_at FROM seen)
SELECT * FROM followed
WHERE coalesce(returned_at, (SELECT max(time) FROM feed_actions)) >= last_seen + INTERVAL 7 DAY
"""
