"""Audience and engagement: active users per day, week and month, likes and
views, post rankings and per-segment activity over the feed log.

All counts of distinct users are exact unless the name says otherwise.  Spark
plans an exact distinct count as a de-duplicating aggregate on (key, user)
followed by a partially aggregated count per key, so a hot key (a viral post,
a busy day) sends one partial count per map task, never all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import (
    action_count,
    age_group,
    ctr,
    day,
    month_name,
    month_start,
    week_start,
)


def enrich_events(feed: DataFrame) -> DataFrame:
    """Every feed row unchanged plus its month name and age band."""
    return feed.withColumns(
        {"month_name": month_name(day("time")), "age_group": age_group("age")}
    )


def active_users(feed: DataFrame, grain: str = "day") -> DataFrame:
    """Exact distinct users per calendar day, Monday-start week or month.

    day: (date, users); week: (week, users) largest first; month: (month,
    users, month_name) largest first.  Ties are ordered by period ascending.
    """
    d = day("time")
    if grain == "day":
        return feed.groupBy(d.alias("date")).agg(
            F.count_distinct("user_id").alias("users")
        )
    if grain == "week":
        return (
            feed.groupBy(week_start(d).alias("week"))
            .agg(F.count_distinct("user_id").alias("users"))
            .orderBy(F.desc("users"), F.asc("week"))
        )
    if grain == "month":
        return (
            feed.groupBy(month_start(d).alias("month"))
            .agg(F.count_distinct("user_id").alias("users"))
            .withColumn("month_name", month_name("month"))
            .orderBy(F.desc("users"), F.asc("month"))
        )
    raise ValueError(f"unknown grain {grain!r}")


def daily_active_users(feed: DataFrame) -> DataFrame:
    return active_users(feed, "day")


def weekly_active_users(feed: DataFrame) -> DataFrame:
    return active_users(feed, "week")


def monthly_active_users(feed: DataFrame) -> DataFrame:
    return active_users(feed, "month")


def approx_daily_active_users(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct users per day estimated with HyperLogLog++ sketches.

    Each day keeps one fixed-size sketch (about 2**14 registers at rsd=0.01),
    merged across map tasks, so memory per day does not grow with the data.
    Repeated rows do not move a sketch.
    """
    return feed.groupBy(day("time").alias("date")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users")
    )


def daily_app_audience(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Distinct users per day over both logs: active in the feed alone, as
    senders of messages alone, or in both.

    Rows shrink to one per day and user before the shuffle, whatever the log.
    """
    in_feed = feed.select(day("time").alias("date"), "user_id", F.lit(True).alias("feed"), F.lit(False).alias("messages"))
    sent = messages.select(day("time").alias("date"), "user_id", F.lit(False).alias("feed"), F.lit(True).alias("messages"))
    users = in_feed.unionByName(sent).groupBy("date", "user_id").agg(F.max("feed").alias("feed"), F.max("messages").alias("messages"))
    return users.groupBy("date").agg(
        F.count("*").alias("users"),
        F.count_if(~F.col("messages")).alias("feed_only"),
        F.count_if(~F.col("feed")).alias("messages_only"),
        F.count_if(F.col("feed") & F.col("messages")).alias("both"),
    )


def daily_likes_views(feed: DataFrame) -> DataFrame:
    """Likes and views per day; days whose rows have other actions get zeros."""
    return feed.groupBy(day("time").alias("date")).agg(
        action_count("like").alias("likes"), action_count("view").alias("views")
    )


def post_stats(feed: DataFrame) -> DataFrame:
    """Per non-null post: views, likes, ctr and reach (distinct users)."""
    return (
        feed.where(F.col("post_id").isNotNull())
        .groupBy("post_id")
        .agg(
            action_count("view").alias("views"),
            action_count("like").alias("likes"),
            F.count_distinct("user_id").alias("coverage"),
        )
        .select("post_id", "views", "likes", ctr().alias("ctr"), "coverage")
    )


def post_ranking(feed: DataFrame) -> DataFrame:
    """All posts ranked by likes descending, ties by post_id."""
    return post_stats(feed).orderBy(F.desc("likes"), F.asc("post_id"))


def top_posts(feed: DataFrame, k: int = 5) -> DataFrame:
    """The k most liked posts (planned as a top-k, not a full sort)."""
    return post_ranking(feed).limit(k)


def feed_preview(feed: DataFrame, n: int = 270000) -> DataFrame:
    """At most n raw feed rows, any rows, to check the connection and columns."""
    return feed.limit(n)


def dau_by_age_group(feed: DataFrame) -> DataFrame:
    """Distinct users per day and age band (NULL band included)."""
    return feed.groupBy(
        day("time").alias("date"), age_group("age").alias("age_group")
    ).agg(F.count_distinct("user_id").alias("users"))


def monthly_users_by_age_group(feed: DataFrame) -> DataFrame:
    """Distinct users per calendar month and age band, with the month's name."""
    return (
        feed.groupBy(
            month_start(day("time")).alias("month"), age_group("age").alias("age_group")
        )
        .agg(F.count_distinct("user_id").alias("users"))
        .select("month", month_name("month").alias("month_name"), "age_group", "users")
    )


def dau_by_source(feed: DataFrame) -> DataFrame:
    """Distinct users per day and acquisition source (NULL source included)."""
    return feed.groupBy(day("time").alias("date"), "source").agg(
        F.count_distinct("user_id").alias("users")
    )


def daily_ctr_by_os(feed: DataFrame) -> DataFrame:
    """Per day and stored os value: active users, likes, views and ctr."""
    return (
        feed.groupBy(day("time").alias("date"), "os")
        .agg(
            F.count_distinct("user_id").alias("dau"),
            action_count("like").alias("likes"),
            action_count("view").alias("views"),
        )
        .withColumn("ctr", ctr())
    )


def weekly_kpis(feed: DataFrame) -> DataFrame:
    """Per Monday-start week: active users, likes, views and ctr."""
    return (
        feed.groupBy(week_start(day("time")).alias("week"))
        .agg(
            F.count_distinct("user_id").alias("wau"),
            action_count("like").alias("likes"),
            action_count("view").alias("views"),
        )
        .withColumn("ctr", ctr())
    )


def top_posts_per_day(feed: DataFrame, k: int = 5) -> DataFrame:
    """The k most liked posts of each day with that day's likes and views.

    The rank filter on a row_number window is planned with a partial
    per-partition group limit before the shuffle, so a day never ships more
    than k candidates per map task to the task that ranks it.
    """
    per_day = (
        feed.where(F.col("post_id").isNotNull())
        .groupBy(day("time").alias("date"), "post_id")
        .agg(action_count("like").alias("likes"), action_count("view").alias("views"))
    )
    w = Window.partitionBy("date").orderBy(F.desc("likes"), F.asc("post_id"))
    return (
        per_day.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("date", "rank", "post_id", "likes", "views")
    )


def user_lifetime_summary(feed: DataFrame) -> DataFrame:
    """One row per user: first and last day, active days and weeks, views,
    likes and distinct posts reached.

    Written as two pre-aggregations joined on user_id rather than one
    aggregate with three distinct counts, which would expand every raw row
    three times before the shuffle.
    """
    per_day = feed.groupBy("user_id", day("time").alias("d")).agg(
        action_count("view").alias("views"), action_count("like").alias("likes")
    )
    per_user = per_day.groupBy("user_id").agg(
        F.min("d").alias("first_day"),
        F.max("d").alias("last_day"),
        F.count("*").alias("active_days"),
        F.count_distinct(week_start("d")).alias("active_weeks"),
        F.sum("views").alias("views"),
        F.sum("likes").alias("likes"),
    )
    posts = (
        feed.where(F.col("post_id").isNotNull())
        .select("user_id", "post_id")
        .distinct()
        .groupBy("user_id")
        .agg(F.count("*").alias("posts"))
    )
    return per_user.join(posts, "user_id", "left").select(
        "user_id",
        "first_day",
        "last_day",
        "active_days",
        "active_weeks",
        "views",
        "likes",
        F.coalesce("posts", F.lit(0)).alias("posts"),
    )


def daily_message_activity(messages: DataFrame) -> DataFrame:
    """Per day: messages, distinct senders, distinct recipients, self messages."""
    return messages.groupBy(day("time").alias("date")).agg(
        F.count("*").alias("messages"),
        F.count_distinct("user_id").alias("senders"),
        F.count_distinct("receiver_id").alias("receivers"),
        F.count_if(F.col("receiver_id") == F.col("user_id")).alias("self_messages"),
    )


# Reference SQL (DuckDB dialect) stating what each job returns, over views
# named after the input tables.  Tests compare the jobs with these.

AGE_GROUP_SQL = """CASE WHEN age < 14 THEN 'дети' WHEN age <= 20 THEN 'подростки'
  WHEN age <= 34 THEN 'молодежь' WHEN age <= 59 THEN 'взрослые'
  WHEN age >= 60 THEN 'пожилые' END"""

ENRICH_EVENTS_SQL = f"""
SELECT *, strftime(CAST(time AS DATE), '%B') AS month_name, {AGE_GROUP_SQL} AS age_group
FROM feed_actions
"""

DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(time AS DATE) AS date, count(DISTINCT user_id) AS users
FROM feed_actions GROUP BY 1
"""

WEEKLY_ACTIVE_USERS_SQL = """
SELECT CAST(date_trunc('week', CAST(time AS DATE)) AS DATE) AS week,
       count(DISTINCT user_id) AS users
FROM feed_actions GROUP BY 1 ORDER BY users DESC, week
"""

MONTHLY_ACTIVE_USERS_SQL = """
SELECT month, users, strftime(month, '%B') AS month_name FROM (
  SELECT CAST(date_trunc('month', CAST(time AS DATE)) AS DATE) AS month,
         count(DISTINCT user_id) AS users
  FROM feed_actions GROUP BY 1)
ORDER BY users DESC, month
"""

DAILY_LIKES_VIEWS_SQL = """
SELECT CAST(time AS DATE) AS date,
       count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'view') AS views
FROM feed_actions GROUP BY 1
"""

POST_RANKING_SQL = """
SELECT post_id, views, likes, CAST(likes AS DOUBLE) / NULLIF(views, 0) AS ctr, coverage
FROM (SELECT post_id,
             count(*) FILTER (WHERE action = 'view') AS views,
             count(*) FILTER (WHERE action = 'like') AS likes,
             count(DISTINCT user_id) AS coverage
      FROM feed_actions WHERE post_id IS NOT NULL GROUP BY post_id)
ORDER BY likes DESC, post_id
"""

TOP_POSTS_SQL = POST_RANKING_SQL + " LIMIT {k}"

DAU_BY_AGE_GROUP_SQL = f"""
SELECT CAST(time AS DATE) AS date, {AGE_GROUP_SQL} AS age_group,
       count(DISTINCT user_id) AS users
FROM feed_actions GROUP BY 1, 2
"""

MONTHLY_USERS_BY_AGE_GROUP_SQL = f"""
SELECT month, strftime(month, '%B') AS month_name, age_group, users FROM (
  SELECT CAST(date_trunc('month', CAST(time AS DATE)) AS DATE) AS month,
         {AGE_GROUP_SQL} AS age_group, count(DISTINCT user_id) AS users
  FROM feed_actions GROUP BY 1, 2)
"""

DAU_BY_SOURCE_SQL = """
SELECT CAST(time AS DATE) AS date, source, count(DISTINCT user_id) AS users
FROM feed_actions GROUP BY 1, 2
"""

DAILY_CTR_BY_OS_SQL = """
SELECT date, os, dau, likes, views, CAST(likes AS DOUBLE) / NULLIF(views, 0) AS ctr
FROM (SELECT CAST(time AS DATE) AS date, os, count(DISTINCT user_id) AS dau,
             count(*) FILTER (WHERE action = 'like') AS likes,
             count(*) FILTER (WHERE action = 'view') AS views
      FROM feed_actions GROUP BY 1, 2)
"""

WEEKLY_KPIS_SQL = """
SELECT week, wau, likes, views, CAST(likes AS DOUBLE) / NULLIF(views, 0) AS ctr
FROM (SELECT CAST(date_trunc('week', CAST(time AS DATE)) AS DATE) AS week,
             count(DISTINCT user_id) AS wau,
             count(*) FILTER (WHERE action = 'like') AS likes,
             count(*) FILTER (WHERE action = 'view') AS views
      FROM feed_actions GROUP BY 1)
"""

TOP_POSTS_PER_DAY_SQL = """
SELECT date, CAST(rank AS INTEGER) AS rank, post_id, likes, views FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY likes DESC, post_id) AS rank
  FROM (SELECT CAST(time AS DATE) AS date, post_id,
               count(*) FILTER (WHERE action = 'like') AS likes,
               count(*) FILTER (WHERE action = 'view') AS views
        FROM feed_actions WHERE post_id IS NOT NULL GROUP BY 1, 2))
WHERE rank <= {k}
"""

USER_LIFETIME_SUMMARY_SQL = """
SELECT user_id, min(CAST(time AS DATE)) AS first_day, max(CAST(time AS DATE)) AS last_day,
       count(DISTINCT CAST(time AS DATE)) AS active_days,
       count(DISTINCT date_trunc('week', CAST(time AS DATE))) AS active_weeks,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') AS likes,
       count(DISTINCT post_id) AS posts
FROM feed_actions GROUP BY user_id
"""

DAILY_MESSAGE_ACTIVITY_SQL = """
SELECT CAST(time AS DATE) AS date, count(*) AS messages,
       count(DISTINCT user_id) AS senders, count(DISTINCT receiver_id) AS receivers,
       count(*) FILTER (WHERE receiver_id = user_id) AS self_messages
FROM message_actions GROUP BY 1
"""

DAILY_APP_AUDIENCE_SQL = """
WITH f AS (SELECT DISTINCT CAST(time AS DATE) AS date, user_id FROM feed_actions),
     m AS (SELECT DISTINCT CAST(time AS DATE) AS date, user_id FROM message_actions)
SELECT date, count(*) AS users,
       count(*) FILTER (WHERE m.user_id IS NULL) AS feed_only,
       count(*) FILTER (WHERE f.user_id IS NULL) AS messages_only,
       count(*) FILTER (WHERE f.user_id IS NOT NULL AND m.user_id IS NOT NULL) AS both
FROM f FULL JOIN m USING (date, user_id)
GROUP BY date
"""
