"""Team ratings against the equations that define them, and the churn forecast by
what it may know and by how users went on."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from feedlens.operators.churn import churn_forecast
from feedlens.operators.team_ratings import team_season_ratings
from feedlens.schemas import FEED_ACTIONS

GAMES = "date date, team string, opponent string, is_home boolean, won boolean, pts int, opponent_pts int"


def sides(date, home, visitor, a, b):
    return [(date, home, visitor, True, a > b, a, b), (date, visitor, home, False, b > a, b, a)]


def test_ratings_solve_the_least_squares_equations(spark):
    rng = random.Random(1)
    autumn, spring, next_season = dt.date(2021, 10, 1), dt.date(2022, 4, 1), dt.date(2022, 7, 1)
    games = []
    for league in ("ab", "cdefghij"):
        for _ in range(30):
            home, visitor = rng.sample(league, 2)
            games.append((rng.choice([autumn, spring]), home, visitor, rng.randint(60, 120), rng.randint(60, 120)))
    games += [(autumn, "x", "y", 90, 80), (autumn, "y", "z", 90, 80), (next_season, "a", "z", 70, 90), (autumn, None, "a", 1, 2)]
    rows = [r for g in games for r in sides(*g)]
    found = team_season_ratings(spark.createDataFrame(rows, GAMES)).collect()
    rating = {(r["season"], r["team"]): r["rating"] for r in found}
    played = [g for g in games if g[1]]
    for season, group in ((2022, "ab"), (2022, "cdefghij"), (2022, "xyz"), (2023, "az")):
        own = [g for g in played if (g[0] >= next_season) == (season == 2023) and g[1] in group and g[2] in group]
        design = np.array([[(t == g[1]) - (t == g[2]) for t in group] for g in own] + [[1] * len(group)], float)
        want = np.linalg.lstsq(design, np.array([g[3] - g[4] for g in own] + [0], float), rcond=None)[0]
        assert np.allclose([rating[season, t] for t in group], want)
    x = next(r for r in found if r["team"] == "y")
    assert (x["games"], x["wins"]) == (2, 1) and len(found) == 15


def test_forecast_knows_habits_but_not_the_future(spark):
    rng = random.Random(2)
    monday = dt.date(2024, 3, 4)
    rows, gone = [], set()
    for user in range(400):
        eager = user % 2 == 0
        for week in range(8):
            if week > 1 and rng.random() < (0.05 if eager else 0.6):
                if week == 7:
                    gone.add(user)
                continue
            for d in rng.sample(range(7), 5 if eager else 1):
                rows.append((user, 1, "view", dt.datetime.combine(monday + dt.timedelta(days=7 * week + d), dt.time(12)), None, None, None, None))
    feed = spark.createDataFrame(rows, FEED_ACTIONS)
    week = monday + dt.timedelta(days=42)
    found = {r["user_id"]: r["probability"] for r in churn_forecast(feed, week).collect()}
    assert found == {r["user_id"]: r["probability"] for r in churn_forecast(feed.where(F.col("time") < "2024-04-22"), week).collect()}
    assert found.keys() == {r[0] for r in rows if week <= r[3].date() < week + dt.timedelta(days=7)}
    left, back = [p for u, p in found.items() if u in gone], [p for u, p in found.items() if u not in gone]
    assert np.mean([a > b for a in left for b in back]) > 0.75
    assert abs(np.mean(list(found.values())) - len(left) / len(found)) < 0.1
    first = churn_forecast(feed, monday).collect()
    assert first and {r["probability"] for r in first} == {0.5}
