"""Daily KPI report: seven days of feed KPIs, the latest day's digest text and
the data behind the report's four charts.

The window holds at most `days` rows, so the report row is built with one
global aggregate over that bounded window; no data beyond seven aggregated
rows ever meets in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import action_count, ctr, day, percent_text
from feedlens.functions.dates import as_date, restrict_days

METRICS = ["dau", "views", "likes", "ctr"]


def kpi_window(feed: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Daily dau, likes, views and ctr for as_of - days .. as_of - 1."""
    end = as_date(as_of) - dt.timedelta(days=1)
    start = as_date(as_of) - dt.timedelta(days=days)
    return daily_kpis(restrict_days(feed, start, end))


def daily_kpis(feed: DataFrame) -> DataFrame:
    """dau, likes, views and ctr of every day with feed rows."""
    return (
        feed.groupBy(day("time").alias("date"))
        .agg(
            F.count_distinct("user_id").alias("dau"),
            action_count("like").alias("likes"),
            action_count("view").alias("views"),
        )
        .withColumn("ctr", ctr())
    )


def kpi_latest(kpis: DataFrame) -> DataFrame:
    """The KPI row of the latest day present (no row for an empty window)."""
    return kpis.orderBy(F.desc("date")).limit(1)


def digest_text(date: F.Column, dau: F.Column, views: F.Column, likes: F.Column, ratio: F.Column) -> F.Column:
    """Five report lines: heading with the date, DAU, views, likes and CTR."""
    ctr_text = F.coalesce(percent_text(ratio), F.lit("n/a"))
    return F.concat_ws(
        "\n",
        F.concat(F.lit("Report for "), F.date_format(date, "yyyy-MM-dd")),
        F.concat(F.lit("DAU: "), dau.cast("string")),
        F.concat(F.lit("Views: "), views.cast("string")),
        F.concat(F.lit("Likes: "), likes.cast("string")),
        F.concat(F.lit("CTR: "), ctr_text),
    )


def kpi_digest(latest: DataFrame) -> DataFrame:
    """(date, text) of the latest KPI row."""
    return latest.select(
        "date",
        digest_text(F.col("date"), F.col("dau"), F.col("views"), F.col("likes"), F.col("ctr")).alias("text"),
    )


def kpi_series(kpis: DataFrame) -> DataFrame:
    """The window in long form: (metric, date, value as double)."""
    wide = kpis.select("date", *[F.col(m).cast("double").alias(m) for m in METRICS])
    return wide.unpivot(["date"], METRICS, "metric", "value").select("metric", "date", "value")


def kpi_report(kpis: DataFrame) -> DataFrame:
    """One report row: report_date, digest text and the sorted metric series.

    A global aggregate over the (at most seven) window rows; an empty window
    gives no row.
    """
    def point(m: str) -> F.Column:
        return F.struct(
            F.lit(m).alias("metric"), F.col("date").alias("date"), F.col(m).cast("double").alias("value")
        )

    latest = F.max_by(F.struct("date", "dau", "views", "likes", "ctr"), "date")
    series = F.flatten(F.collect_list(F.array(*[point(m) for m in METRICS])))
    row = kpis.agg(latest.alias("l"), F.sort_array(series).alias("series"))
    return row.where(F.col("l").isNotNull()).select(
        F.col("l.date").alias("report_date"),
        digest_text(F.col("l.date"), F.col("l.dau"), F.col("l.views"), F.col("l.likes"), F.col("l.ctr")).alias("text"),
        "series",
    )


def _median(values: Column) -> Column:
    """The median of a short array, null if it is empty."""
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def kpi_alerts(feed: DataFrame, weeks: int = 8, least: int = 4, width: float = 5.0) -> DataFrame:
    """Days on which a metric leaves its usual range for that weekday.

    The range is the median of the same weekday in the `weeks` before, plus and
    minus `width` times the median distance from it. At least `least` values are
    needed. Only daily totals are compared, so no day but its own changes with the log's size.
    """
    series = kpi_series(daily_kpis(feed)).select("date", "metric", "value", F.datediff("date", F.lit("1970-01-01")).alias("day"))
    weekday = Window.partitionBy("metric", F.col("day") % 7).orderBy("day").rangeBetween(-7 * weeks, -1)
    return (
        series.withColumn("earlier", F.collect_list("value").over(weekday))
        .where(F.size("earlier") >= least)
        .withColumn("centre", _median(F.col("earlier")))
        .withColumn("spread", _median(F.transform("earlier", lambda x: F.abs(x - F.col("centre")))))
        .withColumns({"low": F.col("centre") - width * F.col("spread"), "high": F.col("centre") + width * F.col("spread")})
        .where((F.col("value") < F.col("low")) | (F.col("value") > F.col("high")))
        .select("date", "metric", "value", "low", "high")
    )


# Reference SQL (DuckDB dialect); {first} = as_of - 7 and {last} = as_of - 1,
# as SQL date expressions.

KPI_WINDOW_SQL = """
SELECT date, dau, likes, views, CAST(likes AS DOUBLE) / NULLIF(views, 0) AS ctr
FROM (SELECT CAST(time AS DATE) AS date, count(DISTINCT user_id) AS dau,
             count(*) FILTER (WHERE action = 'like') AS likes,
             count(*) FILTER (WHERE action = 'view') AS views
      FROM feed_actions
      WHERE CAST(time AS DATE) BETWEEN {first} AND {last}
      GROUP BY 1)
"""

KPI_LATEST_SQL = "SELECT * FROM (" + KPI_WINDOW_SQL + ") ORDER BY date DESC LIMIT 1"

KPI_DIGEST_SQL = (
    "SELECT date, 'Report for ' || strftime(date, '%Y-%m-%d') || chr(10) || 'DAU: ' || dau"
    " || chr(10) || 'Views: ' || views || chr(10) || 'Likes: ' || likes || chr(10) || 'CTR: '"
    " || coalesce(printf('%.4f', round_even(ctr * 100.0, 4)) || '%', 'n/a') AS text FROM ("
    + KPI_LATEST_SQL
    + ")"
)

KPI_SERIES_SQL = (
    "WITH k AS (" + KPI_WINDOW_SQL + """)
SELECT 'dau' AS metric, date, CAST(dau AS DOUBLE) AS value FROM k
UNION ALL SELECT 'views', date, CAST(views AS DOUBLE) FROM k
UNION ALL SELECT 'likes', date, CAST(likes AS DOUBLE) FROM k
UNION ALL SELECT 'ctr', date, ctr FROM k
"""
)

KPI_REPORT_SQL = (
    "WITH k AS (" + KPI_WINDOW_SQL + """),
latest AS (SELECT * FROM k ORDER BY date DESC LIMIT 1),
points AS (
  SELECT 'dau' AS metric, date, CAST(dau AS DOUBLE) AS value FROM k
  UNION ALL SELECT 'views', date, CAST(views AS DOUBLE) FROM k
  UNION ALL SELECT 'likes', date, CAST(likes AS DOUBLE) FROM k
  UNION ALL SELECT 'ctr', date, ctr FROM k),
series AS (
  SELECT list(struct_pack(metric := metric, date := date, value := value) ORDER BY metric, date) AS series
  FROM points)
SELECT l.date AS report_date,
       'Report for ' || strftime(l.date, '%Y-%m-%d') || chr(10) || 'DAU: ' || l.dau
       || chr(10) || 'Views: ' || l.views || chr(10) || 'Likes: ' || l.likes || chr(10) || 'CTR: '
       || coalesce(printf('%.4f', round_even(l.ctr * 100.0, 4)) || '%', 'n/a') AS text,
       s.series
FROM latest l, series s
"""
)

KPI_ALERTS_SQL = """
WITH days AS (
  SELECT CAST(time AS DATE) AS date, count(DISTINCT user_id) AS dau,
         count(*) FILTER (action = 'like') AS likes, count(*) FILTER (action = 'view') AS views
  FROM feed_actions GROUP BY 1),
series AS (
  SELECT date, 'dau' AS metric, CAST(dau AS DOUBLE) AS value FROM days
  UNION ALL SELECT date, 'likes', likes FROM days UNION ALL SELECT date, 'views', views FROM days
  UNION ALL SELECT date, 'ctr', likes / nullif(views, 0) FROM days),
earlier AS (
  SELECT s.date, s.metric, s.value, e.value AS before, median(e.value) OVER (PARTITION BY s.date, s.metric) AS centre
  FROM series s JOIN series e ON e.metric = s.metric AND e.value IS NOT NULL
    AND s.date - e.date BETWEEN 7 AND 56 AND (s.date - e.date) % 7 = 0),
ranges AS (
  SELECT date, metric, value, centre, median(abs(before - centre)) AS spread
  FROM earlier GROUP BY ALL HAVING count(*) >= 4)
SELECT date, metric, value, centre - 5 * spread AS low, centre + 5 * spread AS high
FROM ranges WHERE value < centre - 5 * spread OR value > centre + 5 * spread
"""
