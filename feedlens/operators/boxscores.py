"""Game results parsed from stored box-score pages, each team's recent form,
and a model that predicts the home team's win from that form.

A stored box score ('scores' kind) names the teams in its title, "<away> at
<home> box score", and holds a line score: the away team's periods, then the
home team's.  Its file name carries the league code, the game date
(yyyyMMdd) and a sequence number.  These fixed fields are extracted with
native regular expressions, so parsing stays inside the JVM.

Form features use only games played before the one being predicted (a
window over each team's games ordered by date, ending one row before the
current game), and the model is trained on games before a cut-off date and
applied to the games from that date on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.dates import as_date

TITLE = r"<title>\s*(.+?) at (.+?) box score\s*</title>"
LINESCORE = r"<div class=\"linescore\">([^<]*)</div>"
GAME_FILE = r"^(.+)([0-9]{8})([0-9]{6})\.html$"
FORM_WINDOW = 10
FEATURES = ["form_diff", "points_for_diff", "points_against_diff", "home_games", "away_games"]


# The five predefined XML character entities and what they stand for.
BASIC_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")]


def unescape_basic(c: F.Column) -> F.Column:
    """Decode the five predefined entities (ampersand last, so '&amp;lt;' stays '&lt;')."""
    for entity, char in BASIC_ENTITIES:
        c = F.replace(c, F.lit(entity), F.lit(char))
    return c


def box_score_games(store: DataFrame) -> DataFrame:
    """One row per stored box score with a readable title and line score:
    game_id, league, game_date, away_team, home_team, away_points,
    home_points, home_win. Stored copies are dropped after parsing."""
    pages = (
        store.where((F.col("kind") == "scores") & (F.length("html") > 0)).select("file_name", "html")
    )
    periods = F.transform(
        F.split(F.trim(F.regexp_extract("html", LINESCORE, 1)), r"\s+"), lambda x: x.try_cast("int")
    )
    half = (F.size("periods") / 2).cast("int")
    away_pts = F.aggregate(F.slice("periods", 1, half), F.lit(0), lambda acc, x: acc + x)
    home_pts = F.aggregate(F.slice("periods", half + 1, half), F.lit(0), lambda acc, x: acc + x)
    games = pages.select(
        F.regexp_extract("file_name", GAME_FILE, 1).alias("league"),
        F.regexp_replace("file_name", r"\.html$", "").alias("game_id"),
        F.try_to_date(F.regexp_extract("file_name", GAME_FILE, 2), "yyyyMMdd").alias("game_date"),
        unescape_basic(F.regexp_extract("html", TITLE, 1)).alias("away_team"),
        unescape_basic(F.regexp_extract("html", TITLE, 2)).alias("home_team"),
        periods.alias("periods"),
    ).where(
        (F.length("away_team") > 0)
        & F.col("game_date").isNotNull()
        & (F.size("periods") >= 2)
        & (F.size("periods") % 2 == 0)
        & F.forall("periods", lambda x: x.isNotNull())
    ).dropDuplicates(["game_id"])
    return games.select(
        "game_id",
        "league",
        "game_date",
        "away_team",
        "home_team",
        away_pts.alias("away_points"),
        home_pts.alias("home_points"),
    ).withColumn("home_win", F.col("home_points") > F.col("away_points"))


def team_form(games: DataFrame, window: int = FORM_WINDOW) -> DataFrame:
    """Per (game_id, team): the team's record over its previous `window`
    games (win rate, points scored and allowed per game, games counted).

    The window runs over each team's own games, so its size is bounded by a
    team's schedule, never by the size of the archive.
    """
    def side(team: str, pf: str, pa: str, won: F.Column) -> DataFrame:
        return games.select(
            "game_id", "league", "game_date", F.col(team).alias("team"),
            F.col(pf).alias("points_for"), F.col(pa).alias("points_against"), won.cast("double").alias("won"),
        )

    long = side("home_team", "home_points", "away_points", F.col("home_win")).unionByName(
        side("away_team", "away_points", "home_points", F.col("home_points") < F.col("away_points"))
    )
    w = Window.partitionBy("league", "team").orderBy("game_date", "game_id").rowsBetween(-window, -1)
    return long.select(
        "game_id",
        "team",
        F.avg("won").over(w).alias("form"),
        F.avg("points_for").over(w).alias("points_for"),
        F.avg("points_against").over(w).alias("points_against"),
        F.count("won").over(w).alias("games"),
    )


def game_features(games: DataFrame, window: int = FORM_WINDOW) -> DataFrame:
    """Games with home-minus-away form features; teams without earlier games
    get neutral (zero) differences and a zero game count."""
    form = team_form(games, window)
    home = form.select("game_id", F.col("team").alias("home_team"), *[F.col(c).alias(f"h_{c}") for c in ("form", "points_for", "points_against", "games")])
    away = form.select("game_id", F.col("team").alias("away_team"), *[F.col(c).alias(f"a_{c}") for c in ("form", "points_for", "points_against", "games")])

    def diff(c: str) -> F.Column:
        return F.coalesce(F.col(f"h_{c}") - F.col(f"a_{c}"), F.lit(0.0))

    return (
        games.join(home, ["game_id", "home_team"]).join(away, ["game_id", "away_team"])
        .select(
            "game_id", "league", "game_date", "home_team", "away_team", "home_points", "away_points", "home_win",
            diff("form").alias("form_diff"),
            diff("points_for").alias("points_for_diff"),
            diff("points_against").alias("points_against_diff"),
            F.col("h_games").cast("double").alias("home_games"),
            F.col("a_games").cast("double").alias("away_games"),
        )
    )


def default_cutoff(games: DataFrame, share: float = 0.7) -> dt.date:
    """The game date below which `share` of the games fall."""
    days = games.select(F.datediff("game_date", F.lit(dt.date(1970, 1, 1))).cast("double").alias("d"))
    q = days.approxQuantile("d", [share], 0.001)
    return dt.date(1970, 1, 1) + dt.timedelta(days=int(q[0])) if q else dt.date.max


def boxscore_win_model(
    store: DataFrame, cutoff: dt.date | str | None = None, window: int = FORM_WINDOW
) -> DataFrame:
    """Predicted winner of every game dated on or after `cutoff`, from a
    logistic regression trained on the games before it.

    Output: game_id, game_date, home_team, away_team, home_win_probability,
    predicted_winner, actual_winner.
    """
    games = box_score_games(store)
    cut = as_date(cutoff) if cutoff is not None else default_cutoff(games)
    feats = game_features(games, window).withColumn("label", F.col("home_win").cast("double"))
    train = feats.where(F.col("game_date") < F.lit(cut))
    test = feats.where(F.col("game_date") >= F.lit(cut))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    ).fit(train)
    p_home = vector_to_array("probability")[1]
    return model.transform(test).select(
        "game_id",
        "game_date",
        "home_team",
        "away_team",
        p_home.alias("home_win_probability"),
        F.when(p_home >= 0.5, F.col("home_team")).otherwise(F.col("away_team")).alias("predicted_winner"),
        F.when(F.col("home_win"), F.col("home_team")).otherwise(F.col("away_team")).alias("actual_winner"),
    )
