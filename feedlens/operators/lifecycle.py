"""User lifecycle: weekly new / retained / churned users and start-date
cohort retention per acquisition source.

The weekly flow groups each user's activity into the set of Mondays they
were active (at most 53 per user per year, whatever the user's row count),
so a hyperactive user never becomes a heavy group.  One shuffle builds the
sets; the week/status counts that follow run on small exploded rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import day, week_start
from feedlens.functions.dates import as_date, monday_of, restrict_up_to

STATUSES = ["gone", "new", "old"]


def user_weeks(feed: DataFrame, as_of: dt.date | str) -> DataFrame:
    """(user_id, weeks): the Mondays of the weeks each user was active, up to as_of."""
    return (
        restrict_up_to(feed, as_of)
        .groupBy("user_id")
        .agg(F.collect_set(week_start(day("time"))).alias("weeks"))
    )


def flow_rows(feed: DataFrame, as_of: dt.date | str) -> DataFrame:
    """One row per user and status event: (user_id, this_week, status).

    For every active week w of a user: 'old' if w - 7 is also active, else
    'new'; and 'gone' at w + 7 when the user is not active in w + 7.  The
    week after as_of's week is not reported.
    """
    skipped = F.lit(monday_of(as_of) + dt.timedelta(days=7))
    w = F.col("w")
    nxt = F.date_add(w, 7)
    status = F.when(F.array_contains("weeks", F.date_sub(w, 7)), F.lit("old")).otherwise(
        F.lit("new")
    )
    gone = ~F.array_contains("weeks", nxt) & (nxt != skipped)
    events = F.array(
        F.struct(w.alias("this_week"), status.alias("status")),
        F.when(gone, F.struct(nxt.alias("this_week"), F.lit("gone").alias("status"))),
    )
    return (
        user_weeks(feed, as_of)
        .select("user_id", "weeks", F.explode("weeks").alias("w"))
        .select("user_id", F.explode(events).alias("e"))
        .where(F.col("e").isNotNull())
        .select("user_id", "e.this_week", "e.status")
    )


def _signed(count: F.Column) -> F.Column:
    return F.when(F.col("status") == "gone", -count).otherwise(count)


def new_and_retained_users(feed: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per week and status ('new' / 'old'): the exact number of users."""
    return (
        flow_rows(feed, as_of)
        .where(F.col("status") != "gone")
        .groupBy("this_week", "status")
        .agg(F.count("*").alias("num_users"))
        .select(
            "this_week",
            F.date_sub("this_week", 7).alias("previous_week"),
            "status",
            "num_users",
        )
    )


def churned_users(feed: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per week: minus the number of users active the week before but not this week."""
    return (
        flow_rows(feed, as_of)
        .where(F.col("status") == "gone")
        .groupBy("this_week")
        .agg((-F.count("*")).alias("num_users"))
        .select(
            "this_week",
            F.date_sub("this_week", 7).alias("previous_week"),
            F.lit("gone").alias("status"),
            "num_users",
        )
    )


def weekly_user_flow(feed: DataFrame, as_of: dt.date | str) -> DataFrame:
    """New, old (positive) and gone (negative) users per week, amount ascending."""
    return (
        flow_rows(feed, as_of)
        .groupBy("this_week", "status")
        .agg(_signed(F.count("*")).alias("amount"))
        .orderBy("amount", "this_week", "status")
    )


def approx_weekly_user_flow(
    feed: DataFrame, as_of: dt.date | str, rsd: float = 0.01
) -> DataFrame:
    """The weekly flow with HyperLogLog++ estimates of the distinct users."""
    return (
        flow_rows(feed, as_of)
        .groupBy("this_week", "status")
        .agg(
            _signed(F.approx_count_distinct("user_id", rsd).cast("double")).alias("amount")
        )
        .orderBy("amount", "this_week", "status")
    )


def user_flow_matrix(flow: DataFrame) -> DataFrame:
    """Weekly flow pivoted to one row per week: gone, new, old (NULL if absent)."""
    return (
        flow.groupBy("this_week")
        .pivot("status", STATUSES)
        .agg(F.sum("amount"))
        .select("this_week", *[F.col(s).cast("bigint").alias(s) for s in STATUSES])
    )


def activity_triples(feed: DataFrame) -> DataFrame:
    """Distinct (user_id, source, date) of the feed: the only input the cohort
    jobs need.  Derived once per plan, it lets Spark scan the raw log once and
    reuse the de-duplicated shuffle for every branch that reads it."""
    return feed.select("user_id", "source", day("time").alias("date")).distinct()


def user_source_starts(feed: DataFrame) -> DataFrame:
    """(user_id, source, start_date): first active day of each user and source
    pair, a NULL source being a value of its own."""
    return _starts(activity_triples(feed))


def _starts(triples: DataFrame) -> DataFrame:
    return triples.groupBy("user_id", "source").agg(F.min("date").alias("start_date"))


def _day_sources(triples: DataFrame) -> DataFrame:
    return triples.groupBy("user_id", "date").agg(F.count("*").alias("sources"))


def cohort_users(feed: DataFrame, cohort_date: dt.date | str) -> DataFrame:
    """User and source pairs first seen on the cohort date."""
    return user_source_starts(feed).where(F.col("start_date") == F.lit(as_date(cohort_date)))


def cohort_size_by_day(feed: DataFrame) -> DataFrame:
    """How many user and source pairs start on each day, per source."""
    return user_source_starts(feed).groupBy("start_date", "source").agg(
        F.count("*").alias("pairs")
    )


def user_day_sources(feed: DataFrame) -> DataFrame:
    """(user_id, date, sources): distinct sources (NULL counted) a user was active under each day."""
    return _day_sources(activity_triples(feed))


def cohort_activity(feed: DataFrame, cohort_date: dt.date | str) -> DataFrame:
    """Cohort members active per source and day, counted the way the dashboard
    counts them: each cohort pair (u, s) matches every distinct (u, source,
    day) activity of user u, whatever its source.

    Rather than joining cohort pairs with every activity triple, activity is
    first reduced to one row per user and day carrying the number of
    distinct sources, so the join input is bounded per user by active days.
    """
    triples = activity_triples(feed)
    cohort = _starts(triples).where(F.col("start_date") == F.lit(as_date(cohort_date)))
    return (
        cohort.join(_day_sources(triples), "user_id")
        .groupBy("source", "start_date", "date")
        .agg(F.sum("sources").alias("active_users"))
    )


def _retention_rates(counts: DataFrame, keys: list[str]) -> DataFrame:
    peak = F.max("n").over(Window.partitionBy(*keys))
    return counts.withColumn("rate", F.col("n").cast("double") / peak * F.lit(100.0))


def source_retention(feed: DataFrame, cohort_date: dt.date | str) -> DataFrame:
    """Day-N activity of a start-date cohort per source, as a percentage of
    that source's busiest day (not of day 0)."""
    counts = (
        cohort_activity(feed, cohort_date)
        .groupBy("source", F.datediff("date", "start_date").alias("days"))
        .agg(F.sum("active_users").alias("n"))
    )
    return _retention_rates(counts, ["source"]).select("source", "days", "rate")


def retention_all_cohorts(feed: DataFrame) -> DataFrame:
    """Source retention curves of every start date at once.

    Every (user, source) start is joined with that user's per-day activity
    rows; the result is grouped by (cohort date, source, day offset).  A
    user contributes (sources of the user) x (active days of the user) rows,
    never pairs of users.
    """
    triples = activity_triples(feed)
    starts = _starts(triples).withColumnRenamed("start_date", "cohort_date")
    counts = (
        starts.join(_day_sources(triples), "user_id")
        .groupBy("cohort_date", "source", F.datediff("date", "cohort_date").alias("days"))
        .agg(F.sum("sources").alias("n"))
    )
    return _retention_rates(counts, ["cohort_date", "source"]).select(
        "cohort_date", "source", "days", F.col("n").alias("active_users"), "rate"
    )


# Reference SQL (DuckDB dialect).  {as_of}, {next_monday} and {cohort_date} are
# SQL date expressions.

_USER_WEEKS_SQL = """
uw AS (SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(time AS DATE)) AS DATE) AS w
       FROM feed_actions WHERE CAST(time AS DATE) <= {as_of})"""

NEW_AND_RETAINED_USERS_SQL = (
    "WITH"
    + _USER_WEEKS_SQL
    + """
SELECT a.w AS this_week, CAST(a.w - 7 AS DATE) AS previous_week,
       CASE WHEN b.user_id IS NULL THEN 'new' ELSE 'old' END AS status,
       count(*) AS num_users
FROM uw a LEFT JOIN uw b ON a.user_id = b.user_id AND b.w = a.w - 7
GROUP BY 1, 2, 3
"""
)

CHURNED_USERS_SQL = (
    "WITH"
    + _USER_WEEKS_SQL
    + """
SELECT CAST(a.w + 7 AS DATE) AS this_week, a.w AS previous_week, 'gone' AS status,
       -count(*) AS num_users
FROM uw a LEFT JOIN uw b ON a.user_id = b.user_id AND b.w = a.w + 7
WHERE b.user_id IS NULL AND a.w + 7 <> {next_monday}
GROUP BY 1, 2
"""
)

WEEKLY_USER_FLOW_SQL = (
    "WITH"
    + _USER_WEEKS_SQL
    + """,
flow AS (
  SELECT a.w AS this_week, CASE WHEN b.user_id IS NULL THEN 'new' ELSE 'old' END AS status, 1 AS n
  FROM uw a LEFT JOIN uw b ON a.user_id = b.user_id AND b.w = a.w - 7
  UNION ALL
  SELECT CAST(a.w + 7 AS DATE), 'gone', -1
  FROM uw a LEFT JOIN uw b ON a.user_id = b.user_id AND b.w = a.w + 7
  WHERE b.user_id IS NULL AND a.w + 7 <> {next_monday})
SELECT this_week, status, CAST(sum(n) AS BIGINT) AS amount FROM flow
GROUP BY 1, 2 ORDER BY amount, this_week, status
"""
)

USER_FLOW_MATRIX_SQL = (
    "WITH"
    + _USER_WEEKS_SQL
    + """,
flow AS (
  SELECT a.w AS this_week, CASE WHEN b.user_id IS NULL THEN 'new' ELSE 'old' END AS status, 1 AS n
  FROM uw a LEFT JOIN uw b ON a.user_id = b.user_id AND b.w = a.w - 7
  UNION ALL
  SELECT CAST(a.w + 7 AS DATE), 'gone', -1
  FROM uw a LEFT JOIN uw b ON a.user_id = b.user_id AND b.w = a.w + 7
  WHERE b.user_id IS NULL AND a.w + 7 <> {next_monday})
SELECT this_week,
       CAST(sum(n) FILTER (WHERE status = 'gone') AS BIGINT) AS gone,
       CAST(sum(n) FILTER (WHERE status = 'new') AS BIGINT) AS new,
       CAST(sum(n) FILTER (WHERE status = 'old') AS BIGINT) AS old
FROM flow GROUP BY 1
"""
)

_STARTS_SQL = """
starts AS (SELECT user_id, source, min(CAST(time AS DATE)) AS start_date
           FROM feed_actions GROUP BY user_id, source)"""

COHORT_USERS_SQL = (
    "WITH" + _STARTS_SQL + "\nSELECT * FROM starts WHERE start_date = {cohort_date}\n"
)

COHORT_SIZE_BY_DAY_SQL = (
    "WITH" + _STARTS_SQL + "\nSELECT start_date, source, count(*) AS pairs FROM starts GROUP BY 1, 2\n"
)

_COHORT_MATCHES_SQL = (
    "WITH"
    + _STARTS_SQL
    + """,
activity AS (SELECT DISTINCT user_id, source, CAST(time AS DATE) AS date FROM feed_actions),
matches AS (
  SELECT c.source, c.start_date, a.date
  FROM (SELECT * FROM starts WHERE start_date = {cohort_date}) c
  JOIN activity a ON a.user_id = c.user_id)"""
)

COHORT_ACTIVITY_SQL = (
    _COHORT_MATCHES_SQL
    + "\nSELECT source, start_date, date, count(*) AS active_users FROM matches GROUP BY 1, 2, 3\n"
)

SOURCE_RETENTION_SQL = (
    _COHORT_MATCHES_SQL
    + """
SELECT source, days, CAST(n AS DOUBLE) / max(n) OVER (PARTITION BY source) * 100.0 AS rate
FROM (SELECT source, CAST(date - start_date AS INTEGER) AS days, count(*) AS n
      FROM matches GROUP BY 1, 2)
"""
)

RETENTION_ALL_COHORTS_SQL = (
    "WITH"
    + _STARTS_SQL
    + """,
activity AS (SELECT DISTINCT user_id, source, CAST(time AS DATE) AS date FROM feed_actions),
counts AS (
  SELECT c.start_date AS cohort_date, c.source, CAST(a.date - c.start_date AS INTEGER) AS days,
         count(*) AS n
  FROM starts c JOIN activity a ON a.user_id = c.user_id GROUP BY 1, 2, 3)
SELECT cohort_date, source, days, n AS active_users,
       CAST(n AS DOUBLE) / max(n) OVER (PARTITION BY cohort_date, source) * 100.0 AS rate
FROM counts
"""
)
