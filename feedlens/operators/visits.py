"""What users do one after the other: visits, likes that follow views, and the
source that brought the sender of a message."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import action_count, day
from feedlens.functions.dates import runs_of_events

IDLE = "30 minutes"
#: Rows that a task puts in order, on average, when senders are looked up.
EVENTS_AT_ONCE = 500_000


def user_sessions(feed: DataFrame, messages: DataFrame, idle: str = IDLE) -> DataFrame:
    """A row per user and visit over both logs. A visit ends when the user does
    nothing for `idle`; receiving a message is no activity."""
    events = feed.select("user_id", "time", "action", F.lit(None).cast("bigint").alias("receiver_id")).unionByName(
        messages.select("user_id", "time", F.lit(None).cast("string").alias("action"), "receiver_id")
    )
    return (
        events.groupBy("user_id", runs_of_events("time", idle))
        .agg(
            F.min("time").alias("started_at"), F.max("time").alias("ended_at"),
            action_count("view").alias("views"), action_count("like").alias("likes"),
            F.count("receiver_id").alias("messages_sent"),
        )
        .drop("session_window")
    )


def seconds_between(start: str, end: str) -> Column:
    return (F.col(end) - F.col(start)).cast("interval second").cast("decimal(20,6)")


def exact_medians(values: DataFrame, key: str, value: str) -> DataFrame:
    """(key, median) over any number of values per key, without gathering them.

    Counts per whole number tell in which one the middle lies; only the values that
    share it are put in order.
    """
    whole = F.floor(value)
    counts = values.groupBy(key, whole.alias("whole")).agg(F.count("*").alias("n"))
    upto = Window.partitionBy(key).orderBy("whole")
    middle = (
        counts.select(
            key, "whole", (F.sum("n").over(upto) - F.col("n")).alias("before"), F.sum("n").over(upto).alias("upto"),
            F.sum("n").over(Window.partitionBy(key)).alias("total"),
        )
        # The middle one of an odd number, else the middle two, counted from 1.
        .withColumns({"low": F.floor((F.col("total") + 1) / 2), "high": F.floor(F.col("total") / 2) + 1})
        .where((F.col("before") < F.col("high")) & (F.col("upto") >= F.col("low")))
    )
    place = F.col("before") + F.row_number().over(Window.partitionBy(key, "whole").orderBy(value))
    return (
        values.withColumn("whole", whole).join(middle, [key, "whole"]).withColumn("place", place)
        .where((F.col("place") == F.col("low")) | (F.col("place") == F.col("high")))
        .groupBy(key).agg(F.avg(F.col(value).cast("double")).alias("median"))
    )


def view_to_like_funnel(feed: DataFrame) -> DataFrame:
    """Per viewed post: its viewers, those who liked it after their first view, and the
    median of the seconds this took them."""
    pair = Window.partitionBy("post_id", "user_id")
    first_view = F.min(F.when(F.col("action") == "view", F.col("time"))).over(pair)
    followed = (F.col("action") == "like") & (F.col("time") >= F.col("first_view"))
    reached = (
        feed.where(F.col("post_id").isNotNull() & F.col("action").isin("view", "like"))
        .select("post_id", "user_id", "action", "time").withColumn("first_view", first_view)
        .where(F.col("first_view").isNotNull())
        .groupBy("post_id", "user_id")
        .agg(F.min("first_view").alias("first_view"), F.min(F.when(followed, F.col("time"))).alias("liked"))
    )
    delays = reached.where(F.col("liked").isNotNull()).select("post_id", seconds_between("first_view", "liked").alias("delay"))
    return (
        reached.groupBy("post_id").agg(F.count("*").alias("viewers"), F.count("liked").alias("likers"))
        .join(exact_medians(delays, "post_id", "delay"), "post_id", "left")
        .select("post_id", "viewers", "likers", (F.col("likers") / F.col("viewers")).alias("conversion"), F.col("median").alias("median_delay"))
    )


def message_source_attribution(messages: DataFrame, feed: DataFrame) -> DataFrame:
    """Every message with the source that its sender's latest earlier feed row names.

    Events are put in order per user and day, so that no user's whole history has to
    pass through one task. What a user brings along from earlier days is looked up
    in one row per user and day. Rows are dealt into more parts as the logs grow, before
    anything sorts or groups them, so a task needs no more memory for longer logs.
    """
    parts = (feed.count() + messages.count()) // EVENTS_AT_ONCE + 1
    dealt = lambda rows: rows.repartition(parts, "user_id", "day")
    named = dealt(feed.where(F.col("source").isNotNull()).select("user_id", "time", "source", day("time").alias("day")))
    known = named.groupBy("user_id", "day", "time").agg(F.min("source").alias("source"))
    sent = messages.select("user_id", "receiver_id", "time", day("time").alias("day"))
    last_of_day = known.groupBy("user_id", "day").agg(F.max_by("source", "time").alias("last"))
    sent_on = dealt(sent.select("user_id", "day")).distinct().withColumn("last", F.lit(None).cast("string"))
    days = last_of_day.unionByName(sent_on).repartition(parts, "user_id")
    earlier = Window.partitionBy("user_id").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    brought = (
        days.withColumn("day", F.datediff("day", F.lit("1970-01-01")))
        .select("user_id", "day", F.last("last", ignorenulls=True).over(earlier).alias("source"))
        .distinct().select("user_id", F.date_add(F.lit("1970-01-01"), F.col("day")).alias("day"), "source")
    )
    events = (
        sent.withColumns({"source": F.lit(None).cast("string"), "kind": F.lit(2)})
        .unionByName(known.withColumn("kind", F.lit(1)), allowMissingColumns=True)
        .unionByName(brought.withColumn("kind", F.lit(0)), allowMissingColumns=True)
    )
    # What was brought along has no time and comes first; feed rows come before messages of the same time.
    so_far = Window.partitionBy("user_id", "day").orderBy("time", "kind").rowsBetween(Window.unboundedPreceding, 0)
    return (
        dealt(events).withColumn("source", F.last("source", ignorenulls=True).over(so_far))
        .where("kind = 2").select("user_id", "receiver_id", "time", "source")
    )


# Reference SQL (DuckDB dialect).

USER_SESSIONS_SQL = """
WITH events AS (
  SELECT user_id, time, action = 'view' AS v, action = 'like' AS l, false AS m FROM feed_actions
  UNION ALL SELECT user_id, time, false, false, receiver_id IS NOT NULL FROM message_actions),
marked AS (
  SELECT *, CASE WHEN time - lag(time) OVER w < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
  FROM events WINDOW w AS (PARTITION BY user_id ORDER BY time)),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY time ROWS UNBOUNDED PRECEDING) AS visit FROM marked)
SELECT user_id, min(time) AS started_at, max(time) AS ended_at,
       count(*) FILTER (v) AS views, count(*) FILTER (l) AS likes, count(*) FILTER (m) AS messages_sent
FROM numbered GROUP BY user_id, visit
"""

VIEW_TO_LIKE_FUNNEL_SQL = """
WITH seen AS (
  SELECT post_id, user_id, min(time) AS first_view FROM feed_actions
  WHERE action = 'view' AND post_id IS NOT NULL GROUP BY ALL),
reached AS (
  SELECT s.post_id, s.user_id, any_value(first_view) AS first_view, min(f.time) AS liked
  FROM seen s LEFT JOIN feed_actions f
    ON f.post_id = s.post_id AND f.user_id = s.user_id AND f.action = 'like' AND f.time >= first_view
  GROUP BY ALL)
SELECT post_id, count(*) AS viewers, count(liked) AS likers, count(liked) / count(*) AS conversion,
       median(date_diff('microsecond', first_view, liked) / 1e6) AS median_delay
FROM reached GROUP BY post_id
"""

MESSAGE_SOURCE_ATTRIBUTION_SQL = """
WITH known AS (
  SELECT user_id, time, min(source) AS source FROM feed_actions WHERE source IS NOT NULL GROUP BY ALL)
SELECT m.user_id, m.receiver_id, m.time, k.source
FROM message_actions m ASOF LEFT JOIN known k ON m.user_id = k.user_id AND m.time >= k.time
"""
