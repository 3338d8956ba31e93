"""Ratings of teams per season from all their results.

A team's rating is in points: the difference of two ratings comes as near as
possible, by least squares, to the margins of the games. Teams that are not linked by
games cannot be compared, so each linked group is rated by itself and its
ratings add up to zero. A group is a league's season: games are summed per pair of
teams before they meet, so its size does not depend on the number of games.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.plans.workspace import written


def season_of(date: str) -> F.Column:
    """The year in which a date's season ends: seasons start in July."""
    return F.year(date) + (F.month(date) >= 7).cast("int")


def linked_teams(pairs: DataFrame) -> DataFrame:
    """(season, team, league): the first team by name that games lead to.

    Names spread along games until nothing changes; teams of a league play most
    others, so this takes a few turns.
    """
    links = pairs.select("season", F.col("a").alias("team"), F.col("b").alias("other")).unionByName(
        pairs.select("season", F.col("b").alias("team"), F.col("a").alias("other"))
    )
    league = links.select("season", "team", F.col("team").alias("league")).distinct()
    changed = True
    while changed:
        heard = links.join(league.withColumnRenamed("team", "other"), ["season", "other"]).groupBy("season", "team").agg(F.min("league").alias("heard"))
        league = written(
            league.join(heard, ["season", "team"])
            .select("season", "team", F.least("league", "heard").alias("league"), (F.col("heard") < F.col("league")).alias("changed")),
            "leagues",
        )
        changed = league.agg(F.max("changed")).first()[0]
        league = league.drop("changed")
    return league


def _rate(pairs: pd.DataFrame) -> pd.DataFrame:
    """Least-squares ratings of one group, from its pairs' games and summed margins."""
    teams = sorted({*pairs["a"], *pairs["b"]})
    number = {t: i for i, t in enumerate(teams)}
    games, margin = np.zeros((len(teams), len(teams))), np.zeros(len(teams))
    for a, b, n, won_by in zip(pairs["a"].map(number), pairs["b"].map(number), pairs["n"], pairs["margin"]):
        games[[a, b], [a, b]] += n
        games[[a, b], [b, a]] -= n
        margin[a] += won_by
        margin[b] -= won_by
    # Of all solutions, the shortest one adds up to zero.
    rating = np.linalg.lstsq(games, margin, rcond=None)[0]
    return pd.DataFrame({"season": pairs["season"].iloc[0], "team": teams, "rating": rating})


def team_season_ratings(games: DataFrame) -> DataFrame:
    """(season, team, games, wins, rating), given two rows per game, one for each team."""
    sides = written(
        games.where(F.col("team").isNotNull() & F.col("opponent").isNotNull())
        .select(season_of("date").alias("season"), "team", "opponent", "is_home", "won", (F.col("pts") - F.col("opponent_pts")).alias("margin")),
        "season-games",
    )
    totals = sides.groupBy("season", "team").agg(F.count("*").alias("games"), F.count_if("won").alias("wins"))
    # Of a game's two rows, the one of the team whose name comes first.
    pairs = (
        sides.where("team < opponent").groupBy("season", F.col("team").alias("a"), F.col("opponent").alias("b"))
        .agg(F.count("*").alias("n"), F.sum("margin").alias("margin"))
    )
    league = linked_teams(pairs).withColumnRenamed("team", "a")
    ratings = pairs.join(league, ["season", "a"]).groupBy("season", "league").applyInPandas(_rate, "season int, team string, rating double")
    return totals.join(ratings, ["season", "team"], "left").select(
        "season", "team", "games", "wins", F.coalesce("rating", F.lit(0.0)).alias("rating")
    )
