"""Team results from box-score pages, each team's recent averages before every
game, and how well these tell home wins from home losses."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.dates import as_date
from feedlens.functions.html_games import SIDES, read_game

FIGURES = ["fg", "fga", "tp", "ft", "trb", "ast", "tov", "pts"]
AVERAGED = [*FIGURES, "opponent_pts"]
PREDICTORS = [*[f"avg_{c}" for c in AVERAGED], "win_share"]
RECENT_GAMES = 10
SELECTION_CUTOFF = dt.date(2023, 7, 1)

_SIDE_COLUMNS = [f"{side}_{c}" for side in SIDES for c in ("team", *FIGURES)]
_PAGE_COLUMNS = ["file_name", "date", *_SIDE_COLUMNS]


def _read_pages(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for file_name, html in zip(pdf["file_name"], pdf["html"]):
            page = read_game(html)
            row = [file_name, page.date]
            for side in SIDES:
                figures = page.figures.get(side, {})
                row += [page.teams.get(side), *[figures.get(c) for c in FIGURES]]
            rows.append(row)
        yield pd.DataFrame(rows, columns=_PAGE_COLUMNS, dtype=object)


def boxscore_team_games(pages: DataFrame) -> DataFrame:
    """Two rows per finished game, one for each team; pages without a date or
    without both teams' points give none. Copies of a page count once: they are
    dropped after parsing, so no page text is shuffled."""
    games = (
        pages.select("file_name", "html")
        .mapInPandas(_read_pages, ", ".join(f"{c} string" for c in _PAGE_COLUMNS))
        .dropDuplicates(["file_name"])
    )

    def figure(side: str, name: str) -> Column:
        return F.trim(f"{side}_{name}").try_cast("int")

    def team(side: str, other: str) -> Column:
        return F.struct(
            F.col(f"{side}_team").alias("team"), F.col(f"{other}_team").alias("opponent"),
            F.lit(side == "home").alias("is_home"), *[figure(side, c).alias(c) for c in FIGURES],
            figure(other, "pts").alias("opponent_pts"), (figure(side, "pts") > figure(other, "pts")).alias("won"),
        )

    date = F.substring(F.trim("date"), 1, 10).try_cast("date")
    return (
        games.select("file_name", date.alias("date"), F.inline(F.array(team(*SIDES), team(*SIDES[::-1]))))
        .where(F.col("date").isNotNull() & F.col("pts").isNotNull() & F.col("opponent_pts").isNotNull())
    )


def _with_predictors(games: DataFrame, n: int) -> DataFrame:
    """Every team's games with averages over its latest `n` games of earlier dates.

    A team's games are first gathered by date. Every date has a game, so the
    last `n` dates hold all that count, and no row sees more than these.
    """
    played = F.struct("file_name", *AVERAGED, "is_home", "won")
    dates = games.groupBy("team", "date").agg(F.sort_array(F.collect_list(played)).alias("played"))
    before = Window.partitionBy("team").orderBy("date").rowsBetween(-n, -1)
    earlier = dates.select("team", "date", "played", F.flatten(F.collect_list("played").over(before)).alias("earlier"))
    latest = earlier.withColumn("latest", F.slice("earlier", F.greatest(F.size("earlier") - n, F.lit(0)) + 1, F.lit(n)))

    def mean(name: str) -> Column:
        values = F.filter(F.transform("latest", lambda g: g[name]), lambda v: v.isNotNull())
        total = F.aggregate(values, F.lit(0).cast("bigint"), lambda t, v: t + v)
        return F.try_divide(total, F.size(values))

    wins = F.size(F.filter("latest", lambda g: g["won"]))
    return latest.select(
        "team", "date", F.size("latest").alias("games"), *[mean(c).alias(f"avg_{c}") for c in AVERAGED],
        F.try_divide(wins, F.size("latest")).alias("win_share"), F.explode("played").alias("game"),
    ).select("game.file_name", "team", "date", "games", *PREDICTORS, "game.is_home", "game.won")


def rolling_team_predictors(games: DataFrame, n: int = RECENT_GAMES) -> DataFrame:
    """Per team and game: averages over the team's latest `n` games of earlier dates."""
    return _with_predictors(games, n).drop("is_home", "won")


def predictor_selection(
    games: DataFrame, cutoff: dt.date | str = SELECTION_CUTOFF, n: int = RECENT_GAMES
) -> DataFrame:
    """The predictors by how strongly the home team's lead in each goes with a
    home win, over games before `cutoff` in which both teams have `n` earlier games."""
    sides = _with_predictors(games, n).where((F.col("date") < F.lit(as_date(cutoff))) & (F.col("games") == n))

    def of(home: bool, name: str) -> Column:
        return F.max(F.when(F.col("is_home") == home, F.col(name)))

    leads = (
        sides.groupBy("file_name")
        .agg(
            F.count("*").alias("teams"), of(True, "won").cast("double").alias("y"),
            *[(of(True, c) - of(False, c)).alias(c) for c in PREDICTORS],
        )
        .where("teams = 2")
    )

    def strength(name: str) -> Column:
        y = F.when(F.col(name).isNotNull(), F.col("y"))
        varies = (F.min(name) < F.max(name)) & (F.min(y) < F.max(y))
        return F.struct(F.count(name).alias("games"), F.when(varies, F.corr(name, "y")).alias("correlation"))

    # Ten results in one row: sorting them needs no further shuffle.
    found = leads.agg(*[strength(c).alias(c) for c in PREDICTORS])
    ranked = F.sort_array(F.array(*[
        F.struct(
            F.col(c)["correlation"].isNull().alias("unknown"), (-F.abs(F.col(c)["correlation"])).alias("weakness"),
            F.lit(c).alias("predictor"), F.col(c)["games"].alias("games"), F.col(c)["correlation"].alias("correlation"),
        )
        for c in PREDICTORS
    ]))
    return found.select(F.posexplode(ranked).alias("place", "r")).select(
        "r.predictor", "r.games", "r.correlation", (F.col("place") + 1).alias("rank")
    )
