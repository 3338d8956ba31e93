"""Daily segment ETL: per-user feed and message activity of a day, merged on
user and recorded attributes, and summed by OS, gender and exact age.

Every function works on a range of days [first, last] (a single day is the
daily job), grouping by (event_date, user_id), so the same plan serves the
daily load, a backfill of many days in one pass, and the streaming
recomputation of the days that late rows touched.

Semantics kept from the legacy ETL on purpose, so that summaries stay
comparable with the rows it already stored:

* the message side's "received" measures are sender-side: a sender who also
  appears as a recipient that day gets messages_received = users_received =
  all of their own rows, else 0 (true inbound counts are a separate job);
* attributes are three independent maxima (gender label 'male' only when the
  maximum recorded gender is 1);
* the two sides match on (event_date, user_id, gender, age, os) with NULL
  matching NULL, so a user whose logs disagree gets two rows;
* slice sums skip NULLs and give 0 when all are NULL; NULL dimension values
  are left out of their slice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import action_count, day, gender_label, week_start
from feedlens.functions.dates import as_date, restrict_days
from feedlens.schemas import MEASURES, SEGMENT_COLUMNS

KEYS = ["event_date", "user_id", "gender", "age", "os"]
FEED_MEASURES = ["views", "likes"]
MESSAGE_MEASURES = ["messages_sent", "messages_received", "users_sent", "users_received"]
DIMENSIONS = ["os", "gender", "age"]


def yesterday(as_of: dt.date | str) -> dt.date:
    return as_date(as_of) - dt.timedelta(days=1)


def _attributes() -> list:
    """Recorded attributes of a user's rows: gender label, maximum age and os."""
    return [
        gender_label(F.max("gender")).alias("gender"),
        F.max("age").alias("age"),
        F.max("os").alias("os"),
    ]


def feed_user_days(feed: DataFrame, first, last) -> DataFrame:
    """Per (event_date, user_id) in [first, last]: views, likes and attributes."""
    return (
        restrict_days(feed, first, last)
        .groupBy(day("time").alias("event_date"), "user_id")
        .agg(action_count("view").alias("views"), action_count("like").alias("likes"), *_attributes())
        .select("event_date", "user_id", "views", "likes", "gender", "age", "os")
    )


def message_user_days(messages: DataFrame, first, last) -> DataFrame:
    """Per (event_date, sender) in [first, last]: the legacy ETL's message measures.

    The "is this sender also a recipient today" test is a left join to the
    distinct (day, receiver_id) keys, which Spark shuffles on the user id
    rather than broadcasting a set that grows with the data.
    """
    rows = restrict_days(messages, first, last).withColumn("event_date", day("time"))
    senders = rows.groupBy("event_date", "user_id").agg(
        F.count("receiver_id").alias("messages_sent"),
        F.count_distinct("receiver_id").alias("users_sent"),
        F.count("*").alias("all_rows"),
        *_attributes(),
    )
    receivers = (
        rows.where(F.col("receiver_id").isNotNull())
        .select("event_date", F.col("receiver_id").alias("user_id"))
        .distinct()
        .withColumn("is_receiver", F.lit(True))
    )
    received = F.when(F.col("is_receiver"), F.col("all_rows")).otherwise(F.lit(0)).cast("bigint")
    return senders.join(receivers, ["event_date", "user_id"], "left").select(
        "event_date",
        "user_id",
        "messages_sent",
        received.alias("messages_received"),
        "users_sent",
        received.alias("users_received"),
        "gender",
        "age",
        "os",
    )


def user_feed_activity(feed: DataFrame, as_of) -> DataFrame:
    """Yesterday's feed counts and recorded attributes per user."""
    d = yesterday(as_of)
    return feed_user_days(feed, d, d)


def user_message_activity(messages: DataFrame, as_of) -> DataFrame:
    """Yesterday's message measures per sender, as the legacy ETL computes them."""
    d = yesterday(as_of)
    return message_user_days(messages, d, d)


def inbound_user_days(messages: DataFrame, first, last) -> DataFrame:
    """Per (event_date, recipient): messages received and distinct senders."""
    return (
        restrict_days(messages, first, last)
        .where(F.col("receiver_id").isNotNull())
        .groupBy(day("time").alias("event_date"), F.col("receiver_id").alias("user_id"))
        .agg(
            F.count("*").alias("messages_received"),
            F.count_distinct("user_id").alias("users_received"),
        )
    )


def user_inbound_messages(messages: DataFrame, as_of) -> DataFrame:
    """True inbound message counts per recipient for yesterday."""
    d = yesterday(as_of)
    return inbound_user_days(messages, d, d)


def merge_user_days(feed_side: DataFrame, message_side: DataFrame) -> DataFrame:
    """Full outer merge on (event_date, user_id, gender, age, os), NULL
    matching NULL; the measures of a missing side stay NULL.

    Both sides hold one row per (event_date, user_id) and are already
    hash-partitioned on those two columns by their aggregates, so the join
    runs on (event_date, user_id) alone without another shuffle; a user whose
    two sides disagree in any attribute is then split back into one row per
    side, which is exactly what the five-key merge gives.
    """
    attrs = ["gender", "age", "os"]
    f = feed_side.select(
        "event_date", "user_id", *[F.col(a).alias(f"f_{a}") for a in attrs], *FEED_MEASURES,
        F.lit(True).alias("f_present"),
    )
    m = message_side.select(
        "event_date", "user_id", *[F.col(a).alias(f"m_{a}") for a in attrs], *MESSAGE_MEASURES,
        F.lit(True).alias("m_present"),
    )
    j = f.join(m, ["event_date", "user_id"], "full")
    no_feed = [F.lit(None).cast("bigint").alias(c) for c in FEED_MEASURES]
    no_msgs = [F.lit(None).cast("bigint").alias(c) for c in MESSAGE_MEASURES]
    feed_attrs = [F.col(f"f_{a}").alias(a) for a in attrs]
    msg_attrs = [F.col(f"m_{a}").alias(a) for a in attrs]
    feed_vals = [F.col(c) for c in FEED_MEASURES]
    msg_vals = [F.col(c) for c in MESSAGE_MEASURES]
    feed_row = F.struct(*feed_attrs, *feed_vals, *no_msgs)
    msg_row = F.struct(*msg_attrs, *no_feed, *msg_vals)
    merged = F.struct(*feed_attrs, *feed_vals, *msg_vals)
    same = None
    for a in attrs:
        eq = F.col(f"f_{a}").eqNullSafe(F.col(f"m_{a}"))
        same = eq if same is None else (same & eq)
    both = F.col("f_present").isNotNull() & F.col("m_present").isNotNull()
    rows = (
        F.when(both & same, F.array(merged))
        .when(both, F.array(feed_row, msg_row))
        .when(F.col("f_present").isNotNull(), F.array(feed_row))
        .otherwise(F.array(msg_row))
    )
    return j.select("event_date", "user_id", F.explode(rows).alias("r")).select(
        "event_date", "user_id", *[F.col(f"r.{c}").alias(c) for c in attrs + FEED_MEASURES + MESSAGE_MEASURES]
    )


def user_daily_activity_range(feed: DataFrame, messages: DataFrame, first, last) -> DataFrame:
    return merge_user_days(feed_user_days(feed, first, last), message_user_days(messages, first, last))


def user_daily_activity(feed: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """Yesterday's per-user feed and message activity, merged."""
    d = yesterday(as_of)
    return user_daily_activity_range(feed, messages, d, d)


def _measure_sums() -> list:
    return [F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in MEASURES]


def slice_by(activity: DataFrame, dimension: str) -> DataFrame:
    """Sum the six measures per event_date and one dimension's non-NULL value."""
    value = F.col(dimension).cast("string")
    return (
        activity.where(F.col(dimension).isNotNull())
        .groupBy("event_date", value.alias("dimension_value"))
        .agg(*_measure_sums())
        .select(
            "event_date",
            F.lit(dimension).alias("dimension"),
            "dimension_value",
            *MEASURES,
        )
    )


def slice_by_os(activity: DataFrame) -> DataFrame:
    return slice_by(activity, "os")


def slice_by_gender(activity: DataFrame) -> DataFrame:
    return slice_by(activity, "gender")


def slice_by_age(activity: DataFrame) -> DataFrame:
    return slice_by(activity, "age")


def dimension_sets(activity: DataFrame) -> DataFrame:
    """All three slices in one aggregate over grouping sets (one Expand, one
    shuffle) instead of three aggregations and a union.  Age is cast to text
    before grouping so the three value columns share one type."""
    prepared = activity.select(
        "event_date",
        F.col("os").alias("os"),
        F.col("gender").alias("gender"),
        F.col("age").cast("string").alias("age"),
        *MEASURES,
    )
    grouped = prepared.groupingSets(
        [["event_date", d] for d in DIMENSIONS], "event_date", *DIMENSIONS
    ).agg(*_measure_sums(), *[F.grouping(d).alias(f"g_{d}") for d in DIMENSIONS])
    dimension = F.when(F.col("g_os") == 0, F.lit("os")).when(F.col("g_gender") == 0, F.lit("gender")).otherwise(F.lit("age"))
    value = F.coalesce(*[F.col(d) for d in DIMENSIONS])
    return grouped.select(
        "event_date", dimension.alias("dimension"), value.alias("dimension_value"), *MEASURES
    ).where(F.col("dimension_value").isNotNull())


def segment_summary_range(feed: DataFrame, messages: DataFrame, first, last) -> DataFrame:
    """The daily segment summary of every day in [first, last] in one pass."""
    activity = user_daily_activity_range(feed, messages, first, last)
    activity = activity.select(
        "event_date", "gender", "age", "os",
        *[F.col(m) for m in MEASURES],
    )
    return dimension_sets(activity).select(*SEGMENT_COLUMNS)


def segment_summary(feed: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """Yesterday's activity summed by OS, gender and exact age, one long table."""
    d = yesterday(as_of)
    return segment_summary_range(feed, messages, d, d)


def segment_summary_true_inbound(feed: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """Yesterday's segment summary whose received measures are real inbound
    figures: messages_received = messages addressed to the segment's users,
    users_received = distinct senders who wrote to any user of the segment.

    A user's segment comes from their own rows of the day in either log
    (gender label from the maximum recorded gender, maximum age and os).
    Recipients with no row of their own that day have no known segment and
    are left out, as are NULL attribute values.  Views, likes and the sent
    measures are as in segment_summary.
    """
    d = yesterday(as_of)
    fm = restrict_days(feed, d, d).select("user_id", "gender", "age", "os")
    mm = restrict_days(messages, d, d).select("user_id", "gender", "age", "os")
    attrs = fm.unionByName(mm).groupBy("user_id").agg(*_attributes())
    activity = (
        user_daily_activity_range(feed, messages, d, d)
        .select("event_date", "gender", "age", "os", *FEED_MEASURES, "messages_sent", "users_sent")
        .withColumn("messages_received", F.lit(None).cast("bigint"))
        .withColumn("users_received", F.lit(None).cast("bigint"))
    )
    base = dimension_sets(activity.select("event_date", "gender", "age", "os", *MEASURES))
    inbound_rows = (
        restrict_days(messages, d, d)
        .where(F.col("receiver_id").isNotNull())
        .groupBy(F.col("receiver_id").alias("user_id"), F.col("user_id").alias("sender_id"))
        .agg(F.count("*").alias("n"))
        # Apart from their aggregate's partitions, the attributes are shuffled for
        # this join alone, which lets adaptive execution split a recipient whom
        # very many users write to.
        .join(attrs.hint("rebalance"), "user_id")
    )
    inbound = (
        inbound_rows.select(
            "sender_id", "n",
            F.col("os"),
            F.col("gender"),
            F.col("age").cast("string").alias("age"),
        )
        .groupingSets([[x] for x in DIMENSIONS], *DIMENSIONS)
        .agg(
            F.sum("n").alias("in_messages"),
            F.count_distinct("sender_id").alias("in_senders"),
            *[F.grouping(x).alias(f"g_{x}") for x in DIMENSIONS],
        )
        .select(
            F.when(F.col("g_os") == 0, F.lit("os")).when(F.col("g_gender") == 0, F.lit("gender")).otherwise(F.lit("age")).alias("dimension"),
            F.coalesce(*[F.col(x) for x in DIMENSIONS]).alias("dimension_value"),
            "in_messages",
            "in_senders",
        )
        .where(F.col("dimension_value").isNotNull())
    )
    out = base.drop("messages_received", "users_received").join(
        inbound, ["dimension", "dimension_value"], "full"
    )
    zero = F.lit(0).cast("bigint")
    return out.select(
        F.lit(d).alias("event_date"),
        "dimension",
        "dimension_value",
        F.coalesce("likes", zero).alias("likes"),
        F.coalesce("views", zero).alias("views"),
        F.coalesce("in_messages", zero).alias("messages_received"),
        F.coalesce("messages_sent", zero).alias("messages_sent"),
        F.coalesce("in_senders", zero).alias("users_received"),
        F.coalesce("users_sent", zero).alias("users_sent"),
    )


def segment_history_dedupe(history: DataFrame) -> DataFrame:
    """Drop exact repeats left by retried loads; rows differing in any column stay."""
    return history.distinct()


def segment_summary_week(history: DataFrame) -> DataFrame:
    """Stored daily summary rolled up to Monday-start weeks, each distinct row once."""
    return (
        history.distinct()
        .groupBy(week_start("event_date").alias("week"), "dimension", "dimension_value")
        .agg(
            F.count_distinct("event_date").alias("days"),
            *[F.sum(m).cast("bigint").alias(m) for m in MEASURES],
        )
    )


def segment_summary_audit(
    history: DataFrame, feed: DataFrame, messages: DataFrame, first, last
) -> DataFrame:
    """Segments whose stored rows disagree with a fresh recomputation, per day.

    status 'missing': only the recomputation has the segment; 'stale': only
    the stored table has it; 'changed': both have it but no stored row
    equals the fresh one in all six measures.  One join of the stored rows
    with the fresh rows on the segment key, then an aggregate on the same
    key (which reuses the join's partitioning).
    """
    keys = ["event_date", "dimension", "dimension_value"]
    lo, hi = as_date(first), as_date(last)
    stored = (
        history.where((F.col("event_date") >= F.lit(lo)) & (F.col("event_date") <= F.lit(hi)))
        .distinct()
        .withColumn("stored", F.lit(True))
    )
    fresh = segment_summary_range(feed, messages, lo, hi)
    fresh = fresh.select(*keys, *[F.col(m).alias(f"fresh_{m}") for m in MEASURES]).withColumn(
        "fresh", F.lit(True)
    )
    same = None
    for m in MEASURES:
        eq = F.col(m) == F.col(f"fresh_{m}")
        same = eq if same is None else (same & eq)
    verdict = (
        stored.join(fresh, keys, "full")
        .groupBy(*keys)
        .agg(
            F.max(F.coalesce("stored", F.lit(False))).alias("in_stored"),
            F.max(F.coalesce("fresh", F.lit(False))).alias("in_fresh"),
            F.max(F.coalesce(same, F.lit(False))).alias("equal"),
        )
    )
    status = (
        F.when(~F.col("in_stored"), F.lit("missing"))
        .when(~F.col("in_fresh"), F.lit("stale"))
        .when(~F.col("equal"), F.lit("changed"))
    )
    return verdict.select(*keys, status.alias("status")).where(F.col("status").isNotNull())


# Reference SQL (DuckDB dialect).  {day} is the summarised day (as_of - 1),
# {first} and {last} bound a range of days; all are SQL date expressions.

_ACTIVITY_CTES_SQL = """
f AS (
  SELECT CAST(time AS DATE) AS event_date, user_id,
         count(*) FILTER (WHERE action = 'view') AS views,
         count(*) FILTER (WHERE action = 'like') AS likes,
         CASE WHEN max(gender) = 1 THEN 'male' ELSE 'female' END AS gender,
         max(age) AS age, max(os) AS os
  FROM feed_actions WHERE CAST(time AS DATE) BETWEEN {first} AND {last}
  GROUP BY 1, 2),
r AS (
  SELECT DISTINCT CAST(time AS DATE) AS event_date, receiver_id FROM message_actions
  WHERE CAST(time AS DATE) BETWEEN {first} AND {last} AND receiver_id IS NOT NULL),
s AS (
  SELECT CAST(time AS DATE) AS event_date, user_id,
         count(receiver_id) AS messages_sent, count(DISTINCT receiver_id) AS users_sent,
         count(*) AS all_rows,
         CASE WHEN max(gender) = 1 THEN 'male' ELSE 'female' END AS gender,
         max(age) AS age, max(os) AS os
  FROM message_actions WHERE CAST(time AS DATE) BETWEEN {first} AND {last}
  GROUP BY 1, 2),
m AS (
  SELECT s.event_date, s.user_id, s.messages_sent,
         CASE WHEN r.receiver_id IS NULL THEN 0 ELSE s.all_rows END AS messages_received,
         s.users_sent,
         CASE WHEN r.receiver_id IS NULL THEN 0 ELSE s.all_rows END AS users_received,
         s.gender, s.age, s.os
  FROM s LEFT JOIN r ON r.event_date = s.event_date AND r.receiver_id = s.user_id),
a AS (
  SELECT coalesce(f.event_date, m.event_date) AS event_date,
         coalesce(f.user_id, m.user_id) AS user_id,
         coalesce(f.gender, m.gender) AS gender,
         coalesce(f.age, m.age) AS age,
         coalesce(f.os, m.os) AS os,
         f.views, f.likes, m.messages_sent, m.messages_received, m.users_sent, m.users_received
  FROM f FULL OUTER JOIN m
    ON f.event_date = m.event_date AND f.user_id = m.user_id
   AND f.gender IS NOT DISTINCT FROM m.gender
   AND f.age IS NOT DISTINCT FROM m.age
   AND f.os IS NOT DISTINCT FROM m.os)"""

_SUMS_SQL = """CAST(coalesce(sum(likes), 0) AS BIGINT) AS likes,
       CAST(coalesce(sum(views), 0) AS BIGINT) AS views,
       CAST(coalesce(sum(messages_received), 0) AS BIGINT) AS messages_received,
       CAST(coalesce(sum(messages_sent), 0) AS BIGINT) AS messages_sent,
       CAST(coalesce(sum(users_received), 0) AS BIGINT) AS users_received,
       CAST(coalesce(sum(users_sent), 0) AS BIGINT) AS users_sent"""

_SLICE_SQL = """
SELECT event_date, '{dim}' AS dimension, CAST({dim} AS VARCHAR) AS dimension_value,
       """ + _SUMS_SQL + """
FROM a WHERE {dim} IS NOT NULL GROUP BY event_date, {dim}"""

USER_FEED_ACTIVITY_SQL = (
    "WITH" + _ACTIVITY_CTES_SQL + "\nSELECT event_date, user_id, views, likes, gender, age, os FROM f\n"
)

USER_MESSAGE_ACTIVITY_SQL = (
    "WITH" + _ACTIVITY_CTES_SQL + """
SELECT event_date, user_id, messages_sent, CAST(messages_received AS BIGINT) AS messages_received,
       users_sent, CAST(users_received AS BIGINT) AS users_received, gender, age, os FROM m
"""
)

USER_INBOUND_MESSAGES_SQL = """
SELECT CAST(time AS DATE) AS event_date, receiver_id AS user_id,
       count(*) AS messages_received, count(DISTINCT user_id) AS users_received
FROM message_actions
WHERE CAST(time AS DATE) BETWEEN {first} AND {last} AND receiver_id IS NOT NULL
GROUP BY 1, 2
"""

USER_DAILY_ACTIVITY_SQL = (
    "WITH" + _ACTIVITY_CTES_SQL + """
SELECT event_date, user_id, gender, age, os, views, likes, messages_sent,
       CAST(messages_received AS BIGINT) AS messages_received, users_sent,
       CAST(users_received AS BIGINT) AS users_received FROM a
"""
)

SLICE_BY_OS_SQL = "WITH" + _ACTIVITY_CTES_SQL + _SLICE_SQL.replace("{dim}", "os")
SLICE_BY_GENDER_SQL = "WITH" + _ACTIVITY_CTES_SQL + _SLICE_SQL.replace("{dim}", "gender")
SLICE_BY_AGE_SQL = "WITH" + _ACTIVITY_CTES_SQL + _SLICE_SQL.replace("{dim}", "age")

SEGMENT_SUMMARY_SQL = (
    "WITH"
    + _ACTIVITY_CTES_SQL
    + _SLICE_SQL.replace("{dim}", "os")
    + "\nUNION ALL"
    + _SLICE_SQL.replace("{dim}", "gender")
    + "\nUNION ALL"
    + _SLICE_SQL.replace("{dim}", "age")
    + "\n"
)

SEGMENT_HISTORY_DEDUPE_SQL = "SELECT DISTINCT * FROM segment_summary_history"

SEGMENT_SUMMARY_WEEK_SQL = """
SELECT CAST(date_trunc('week', event_date) AS DATE) AS week, dimension, dimension_value,
       count(DISTINCT event_date) AS days,
       CAST(sum(likes) AS BIGINT) AS likes, CAST(sum(views) AS BIGINT) AS views,
       CAST(sum(messages_received) AS BIGINT) AS messages_received,
       CAST(sum(messages_sent) AS BIGINT) AS messages_sent,
       CAST(sum(users_received) AS BIGINT) AS users_received,
       CAST(sum(users_sent) AS BIGINT) AS users_sent
FROM (SELECT DISTINCT * FROM segment_summary_history)
GROUP BY 1, 2, 3
"""

SEGMENT_SUMMARY_AUDIT_SQL = (
    "WITH"
    + _ACTIVITY_CTES_SQL
    + """,
fresh AS ("""
    + _SLICE_SQL.replace("{dim}", "os")
    + "\n  UNION ALL"
    + _SLICE_SQL.replace("{dim}", "gender")
    + "\n  UNION ALL"
    + _SLICE_SQL.replace("{dim}", "age")
    + """),
stored AS (SELECT DISTINCT * FROM segment_summary_history
           WHERE event_date BETWEEN {first} AND {last}),
keys AS (SELECT event_date, dimension, dimension_value FROM fresh
         UNION SELECT event_date, dimension, dimension_value FROM stored)
SELECT k.event_date, k.dimension, k.dimension_value,
  CASE
    WHEN NOT EXISTS (SELECT 1 FROM stored s WHERE s.event_date = k.event_date
                     AND s.dimension = k.dimension AND s.dimension_value = k.dimension_value)
      THEN 'missing'
    WHEN NOT EXISTS (SELECT 1 FROM fresh f WHERE f.event_date = k.event_date
                     AND f.dimension = k.dimension AND f.dimension_value = k.dimension_value)
      THEN 'stale'
    WHEN NOT EXISTS (SELECT 1 FROM stored s JOIN fresh f USING (event_date, dimension, dimension_value)
                     WHERE s.event_date = k.event_date AND s.dimension = k.dimension
                       AND s.dimension_value = k.dimension_value
                       AND s.likes = f.likes AND s.views = f.views
                       AND s.messages_received = f.messages_received
                       AND s.messages_sent = f.messages_sent
                       AND s.users_received = f.users_received AND s.users_sent = f.users_sent)
      THEN 'changed'
  END AS status
FROM keys k
WHERE status IS NOT NULL
"""
)

_BASE_SLICE_SQL = """
SELECT '{dim}' AS dimension, CAST({dim} AS VARCHAR) AS dimension_value,
       CAST(coalesce(sum(likes), 0) AS BIGINT) AS likes,
       CAST(coalesce(sum(views), 0) AS BIGINT) AS views,
       CAST(coalesce(sum(messages_sent), 0) AS BIGINT) AS messages_sent,
       CAST(coalesce(sum(users_sent), 0) AS BIGINT) AS users_sent
FROM a WHERE {dim} IS NOT NULL GROUP BY {dim}"""

_INBOUND_SLICE_SQL = """
SELECT '{dim}' AS dimension, CAST({dim} AS VARCHAR) AS dimension_value,
       count(*) AS in_messages, count(DISTINCT sender_id) AS in_senders
FROM inbound WHERE {dim} IS NOT NULL GROUP BY {dim}"""

SEGMENT_SUMMARY_TRUE_INBOUND_SQL = (
    "WITH"
    + _ACTIVITY_CTES_SQL
    + """,
base AS ("""
    + "\n  UNION ALL".join(_BASE_SLICE_SQL.replace("{dim}", d) for d in DIMENSIONS)
    + """),
own AS (
  SELECT user_id, gender, age, os FROM feed_actions
  WHERE CAST(time AS DATE) BETWEEN {first} AND {last}
  UNION ALL
  SELECT user_id, gender, age, os FROM message_actions
  WHERE CAST(time AS DATE) BETWEEN {first} AND {last}),
attrs AS (
  SELECT user_id, CASE WHEN max(gender) = 1 THEN 'male' ELSE 'female' END AS gender,
         max(age) AS age, max(os) AS os
  FROM own GROUP BY user_id),
inbound AS (
  SELECT m.user_id AS sender_id, t.gender, t.age, t.os
  FROM message_actions m JOIN attrs t ON t.user_id = m.receiver_id
  WHERE CAST(m.time AS DATE) BETWEEN {first} AND {last}),
islices AS ("""
    + "\n  UNION ALL".join(_INBOUND_SLICE_SQL.replace("{dim}", d) for d in DIMENSIONS)
    + """)
SELECT {first} AS event_date,
       coalesce(b.dimension, i.dimension) AS dimension,
       coalesce(b.dimension_value, i.dimension_value) AS dimension_value,
       coalesce(b.likes, 0) AS likes, coalesce(b.views, 0) AS views,
       coalesce(i.in_messages, 0) AS messages_received,
       coalesce(b.messages_sent, 0) AS messages_sent,
       coalesce(i.in_senders, 0) AS users_received,
       coalesce(b.users_sent, 0) AS users_sent
FROM base b FULL JOIN islices i
  ON b.dimension = i.dimension AND b.dimension_value = i.dimension_value
"""
)
