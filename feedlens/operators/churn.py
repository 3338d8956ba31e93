"""Forecast which of a week's active feed users stay away the week after."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import day, week_start
from feedlens.functions.dates import as_date, restrict_days

HABITS = ["days", "actions", "silent_days", "was_back", "weeks_before", "is_new"]
LEARNED_WEEKS = 5
REMEMBERED_WEEKS = 4


def weekly_habits(feed: DataFrame) -> DataFrame:
    """A row per user and active week: how active the user was in it and in the
    weeks before, and whether the user stayed away the week after.

    A user has at most one row per week, so windows over a user's weeks stay small.
    """
    weeks = (
        feed.groupBy("user_id", day("time").alias("date")).agg(F.count("*").alias("n"))
        .groupBy("user_id", week_start("date").alias("week"))
        .agg(F.count("*").alias("days"), F.log1p(F.sum("n")).alias("actions"), F.max("date").alias("last"))
        .withColumn("number", F.floor(F.datediff("week", F.lit("1970-01-05")) / 7))
    )
    user = Window.partitionBy("user_id").orderBy("number")
    before = F.count("*").over(user.rangeBetween(-REMEMBERED_WEEKS, -1))
    return weeks.select(
        "user_id", "week", F.col("days").cast("double"), "actions",
        (6 - F.datediff("last", "week")).cast("double").alias("silent_days"),
        F.coalesce(F.lag("number").over(user) == F.col("number") - 1, F.lit(False)).cast("double").alias("was_back"),
        before.cast("double").alias("weeks_before"),
        F.lag("number").over(user).isNull().cast("double").alias("is_new"),
        (~F.coalesce(F.lead("number").over(user) == F.col("number") + 1, F.lit(False))).cast("double").alias("left"),
    )


def churn_forecast(feed: DataFrame, week: dt.date | str) -> DataFrame:
    """(user_id, probability) for the users active in the week that starts on the
    Monday `week`: the chance that they do nothing in the feed the week after.

    A logistic regression learns from the weeks before, whose users have had their
    next week; feed rows after `week` are never read. Without earlier
    weeks, or if all their users did the same, the forecast is the share that left.
    """
    monday = as_date(week)
    days = dt.timedelta(days=7 * (LEARNED_WEEKS + REMEMBERED_WEEKS))
    habits = VectorAssembler(inputCols=HABITS, outputCol="features").transform(
        weekly_habits(restrict_days(feed, monday - days, monday + dt.timedelta(days=6)))
    )
    now = habits.where(F.col("week") == F.lit(monday))
    past = habits.where(F.col("week").between(F.lit(monday - dt.timedelta(days=7 * LEARNED_WEEKS)), F.lit(monday - dt.timedelta(days=7))))
    share = past.agg(F.avg("left")).first()[0]
    if share in (None, 0.0, 1.0):
        return now.select("user_id", F.lit(0.5 if share is None else share).alias("probability"))
    model = LogisticRegression(labelCol="left", regParam=0.001).fit(past)
    return model.transform(now).select("user_id", vector_to_array("probability")[1].alias("probability"))
