"""Streaming jobs over the feed and message logs.

Counters (daily active users, daily likes and views, per-post engagement)
keep their running values in Spark's checkpointed state store.  No
watermark is set: every row counts however late it arrives, so the state
keeps one entry per key (day, post) and, for exact distinct counts, one
entry per distinct (key, user).  Each micro-batch emits only the keys it
changed (update mode); `foreachBatch` writes them to an update log under
`<output>/updates/batch_id=<n>`.  A replayed batch after a failure rewrites
its own folder, so the log is exactly-once, and the current result is the
latest logged value per key (`current_values`).

The segment summary is not a running sum (a user's received flag and
distinct recipients depend on the whole day), so each micro-batch lands
per-(day, user) partial aggregates in a date-partitioned table and
recomputes only the days it touched from the landed partials, replacing
those days in the summary table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedlens.functions import action_count, ctr, day, gender_label
from feedlens.operators.segments import dimension_sets, merge_user_days
from feedlens.schemas import FEED_ACTIONS, MEASURES, MESSAGE_ACTIONS, SEGMENT_COLUMNS
from feedlens.sources.summary_table import create_summary_table, read_summary, replace_days


def read_log_stream(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A log folder (or glob) read as a stream of Parquet files in arrival order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _update_log_writer(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/updates/batch_id={batch_id}")

    return write


def _start(updates: DataFrame, output: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_update_log_writer(output))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _latest_snapshot(spark: SparkSession, output: str) -> int | None:
    from feedlens.plans.workspace import path_exists

    if not path_exists(spark, f"{output}/snapshots"):
        return None
    return spark.read.parquet(f"{output}/snapshots").agg(F.max("upto")).first()[0]


def _latest_per_key(
    spark: SparkSession, output: str, keys: list[str], values: list[str], last: int | None = None
) -> DataFrame:
    """Latest value per key over the newest snapshot and the batches after it
    (up to batch `last` when given)."""
    log = spark.read.parquet(f"{output}/updates").select(*keys, *values, "batch_id")
    if last is not None:
        log = log.where(F.col("batch_id") <= last)
    upto = _latest_snapshot(spark, output)
    if upto is not None:
        snap = (
            spark.read.parquet(f"{output}/snapshots")
            .where(F.col("upto") == upto)
            .select(*keys, *values, F.col("upto").alias("batch_id"))
        )
        log = snap.unionByName(log.where(F.col("batch_id") > upto))
    latest = F.max_by(F.struct(*values), "batch_id")
    return log.groupBy(*keys).agg(latest.alias("v")).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def current_values(spark: SparkSession, output: str, keys: list[str], values: list[str]) -> DataFrame:
    """Latest logged value of every key: the streaming job's current result.

    Reads the newest snapshot (if any) plus the update batches logged after
    it, so the cost of a read does not grow with the length of the log.
    """
    return _latest_per_key(spark, output, keys, values)


def snapshot_update_log(spark: SparkSession, output: str, keys: list[str], values: list[str]) -> int | None:
    """Write the current values as `<output>/snapshots/upto=<last batch>`.

    Later reads start from it.  Nothing is deleted: earlier batches stay in
    the log and are simply no longer read.  Can run while the stream runs;
    returns the batch id the snapshot covers (None for an empty log).
    """
    last = spark.read.parquet(f"{output}/updates").agg(F.max("batch_id")).first()[0]
    if last is None or last == _latest_snapshot(spark, output):
        return last
    _latest_per_key(spark, output, keys, values, last).write.mode("errorifexists").parquet(
        f"{output}/snapshots/upto={last}"
    )
    return last


def daily_active_users_updates(feed: DataFrame) -> DataFrame:
    """Distinct (day, user) pairs de-duplicated in state, then counted per day."""
    return (
        feed.select(day("time").alias("date"), "user_id")
        .dropDuplicates(["date", "user_id"])
        .groupBy("date")
        .agg(F.count("*").alias("users"))
    )


def daily_likes_views_updates(feed: DataFrame) -> DataFrame:
    return feed.groupBy(day("time").alias("date")).agg(
        action_count("like").alias("likes"), action_count("view").alias("views")
    )


def post_counts_updates(feed: DataFrame) -> DataFrame:
    return (
        feed.where(F.col("post_id").isNotNull())
        .groupBy("post_id")
        .agg(action_count("view").alias("views"), action_count("like").alias("likes"))
    )


def post_reach_updates(feed: DataFrame) -> DataFrame:
    return (
        feed.where(F.col("post_id").isNotNull())
        .select("post_id", "user_id")
        .dropDuplicates(["post_id", "user_id"])
        .groupBy("post_id")
        .agg(F.count("*").alias("coverage"))
    )


def stream_daily_active_users(
    spark: SparkSession, feed_path: str, output: str, checkpoint: str, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    feed = read_log_stream(spark, feed_path, FEED_ACTIONS, max_files_per_trigger)
    return _start(daily_active_users_updates(feed), output, checkpoint, available_now)


def stream_daily_likes_views(
    spark: SparkSession, feed_path: str, output: str, checkpoint: str, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    feed = read_log_stream(spark, feed_path, FEED_ACTIONS, max_files_per_trigger)
    return _start(daily_likes_views_updates(feed), output, checkpoint, available_now)


def stream_post_engagement(
    spark: SparkSession, feed_path: str, output: str, checkpoint: str, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Two stateful queries over one source: running counts per post, and
    distinct users per post.  Their update logs are joined by
    `post_engagement_view`."""
    feed = read_log_stream(spark, feed_path, FEED_ACTIONS, max_files_per_trigger)
    return [
        _start(post_counts_updates(feed), f"{output}/counts", f"{checkpoint}/counts", available_now),
        _start(post_reach_updates(feed), f"{output}/reach", f"{checkpoint}/reach", available_now),
    ]


def daily_active_users_view(spark: SparkSession, output: str) -> DataFrame:
    return current_values(spark, output, ["date"], ["users"])


def daily_likes_views_view(spark: SparkSession, output: str) -> DataFrame:
    return current_values(spark, output, ["date"], ["likes", "views"])


def post_engagement_view(spark: SparkSession, output: str) -> DataFrame:
    counts = current_values(spark, f"{output}/counts", ["post_id"], ["views", "likes"])
    reach = current_values(spark, f"{output}/reach", ["post_id"], ["coverage"])
    return counts.join(reach, "post_id").select("post_id", "views", "likes", ctr().alias("ctr"), "coverage")


LOG_COLUMNS = ["user_id", "post_id", "action", "receiver_id", "time", "gender", "age", "os", "source"]


def _tagged(df: DataFrame, log: str) -> DataFrame:
    cols = []
    for c in LOG_COLUMNS:
        if c in df.columns:
            cols.append(F.col(c))
        else:
            dtype = "bigint" if c in ("post_id", "receiver_id") else "string"
            cols.append(F.lit(None).cast(dtype).alias(c))
    return df.select(F.lit(log).alias("log"), *cols)


# Landed partials: one table, one row per (part, event_date, user_id[, receiver_id]).
#   part 'feed': views, likes and attribute maxima of the user's feed rows;
#   part 'msg':  messages_sent, all_rows and attribute maxima of the user's messages;
#   part 'pair': one row per distinct (sender, receiver) of the day.
PARTIALS = T.StructType(
    [
        T.StructField("part", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("receiver_id", T.LongType()),
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("messages_sent", T.LongType()),
        T.StructField("all_rows", T.LongType()),
        T.StructField("g", T.IntegerType()),
        T.StructField("a", T.IntegerType()),
        T.StructField("o", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
_NUMS = ["views", "likes", "messages_sent", "all_rows"]


def _partials(rows: DataFrame) -> DataFrame:
    """Pre-aggregate one micro-batch to partials that merge exactly across
    batches: counts add up, maxima take the maximum, pairs de-duplicate."""
    maxima = [F.max("gender").alias("g"), F.max("age").alias("a"), F.max("os").alias("o")]
    zero = F.lit(None).cast("bigint")
    feed = (
        rows.where(F.col("log") == "feed")
        .groupBy("event_date", "user_id")
        .agg(action_count("view").alias("views"), action_count("like").alias("likes"), *maxima)
        .select(F.lit("feed").alias("part"), "event_date", "user_id", zero.alias("receiver_id"),
                "views", "likes", zero.alias("messages_sent"), zero.alias("all_rows"), "g", "a", "o")
    )
    msgs = rows.where(F.col("log") == "messages")
    sent = (
        msgs.groupBy("event_date", "user_id")
        .agg(F.count("receiver_id").alias("messages_sent"), F.count("*").alias("all_rows"), *maxima)
        .select(F.lit("msg").alias("part"), "event_date", "user_id", zero.alias("receiver_id"),
                zero.alias("views"), zero.alias("likes"), "messages_sent", "all_rows", "g", "a", "o")
    )
    pairs = (
        msgs.where(F.col("receiver_id").isNotNull())
        .select("event_date", "user_id", "receiver_id")
        .distinct()
        .select(F.lit("pair").alias("part"), "event_date", "user_id", "receiver_id",
                *[zero.alias(c) for c in _NUMS], F.lit(None).cast("int").alias("g"),
                F.lit(None).cast("int").alias("a"), F.lit(None).cast("string").alias("o"))
    )
    return feed.unionByName(sent).unionByName(pairs)


def _merged_user_days(parts: DataFrame) -> DataFrame:
    """Per-user feed and message sides of the day, merged, from landed partials
    (the same rows the batch job builds from raw logs)."""
    attrs = [
        gender_label(F.max("g")).alias("gender"),
        F.max("a").alias("age"),
        F.max("o").alias("os"),
    ]
    feed = (
        parts.where(F.col("part") == "feed")
        .groupBy("event_date", "user_id")
        .agg(F.sum("views").alias("views"), F.sum("likes").alias("likes"), *attrs)
    )
    pairs = parts.where(F.col("part") == "pair").select("event_date", "user_id", "receiver_id").distinct()
    users_sent = pairs.groupBy("event_date", "user_id").agg(F.count("*").alias("users_sent"))
    receivers = (
        pairs.select("event_date", F.col("receiver_id").alias("user_id")).distinct().withColumn("is_receiver", F.lit(True))
    )
    sent = (
        parts.where(F.col("part") == "msg")
        .groupBy("event_date", "user_id")
        .agg(F.sum("messages_sent").alias("messages_sent"), F.sum("all_rows").alias("all_rows"), *attrs)
        .join(users_sent, ["event_date", "user_id"], "left")
        .join(receivers, ["event_date", "user_id"], "left")
    )
    received = F.when(F.col("is_receiver"), F.col("all_rows")).otherwise(F.lit(0)).cast("bigint")
    msgs = sent.select(
        "event_date", "user_id", "messages_sent", received.alias("messages_received"),
        F.coalesce("users_sent", F.lit(0)).cast("bigint").alias("users_sent"),
        received.alias("users_received"), "gender", "age", "os",
    )
    return merge_user_days(feed, msgs)


def _segment_batch_writer(spark: SparkSession, landing: str, table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("event_date", day("time"))
        parts = _partials(rows).withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist()
        try:
            (
                parts.select(*[f.name for f in PARTIALS.fields])
                .hint("rebalance", "event_date")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("event_date", "batch_id")
                .parquet(landing)
            )
            touched = sorted(r[0] for r in parts.select("event_date").distinct().collect())
        finally:
            parts.unpersist()
        if not touched:
            return
        landed = spark.read.schema(PARTIALS).parquet(landing).where(F.col("event_date").isin(touched))
        activity = _merged_user_days(landed).select("event_date", "gender", "age", "os", *MEASURES)
        fresh = dimension_sets(activity).select(*SEGMENT_COLUMNS)
        replace_days(spark, fresh.checkpoint(), table, touched)

    return write


def stream_segment_summary(
    spark: SparkSession,
    feed_path: str,
    messages_path: str,
    landing: str,
    table: str,
    checkpoint: str,
    location: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain the daily segment summary from both log streams.

    The two logs are unioned into one stream, so one micro-batch sees both
    and no two writers race on a day.  Each batch pre-aggregates its rows to
    per-(day, user) partials and lands them under
    `<landing>/event_date=<d>/batch_id=<n>` (a replay overwrites its own
    folders); it then merges the landed partials of the days it touched and
    replaces those days in the summary table.  Landing partials rather than
    raw rows keeps both the landed volume and the recomputation proportional
    to active users per day, not to events.
    """
    from feedlens.plans.workspace import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    create_summary_table(spark, table, location)
    feed = _tagged(read_log_stream(spark, feed_path, FEED_ACTIONS, max_files_per_trigger), "feed")
    msgs = _tagged(read_log_stream(spark, messages_path, MESSAGE_ACTIONS, max_files_per_trigger), "messages")
    writer = (
        feed.unionByName(msgs)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_segment_batch_writer(spark, landing, table))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def segment_summary_view(spark: SparkSession, table: str) -> DataFrame:
    return read_summary(spark, table)
