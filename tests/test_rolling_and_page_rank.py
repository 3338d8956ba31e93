"""Trailing users against exact sets, and page importance against the linear
equations that define it."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.operators.page_rank import link_target, page_importance
from feedlens.operators.rolling import daily_user_sketches, rolling_active_users
from feedlens.schemas import FEED_ACTIONS
from tests import helpers

SITE = "https://site.example"


def test_trailing_users_from_the_sketches_of_several_loads(spark):
    rng = random.Random(3)
    first = dt.date(2024, 2, 20)
    active = {first + dt.timedelta(d): {rng.randrange(3000) for _ in range(rng.choice([5, 900]))} for d in (*range(12), 20, 50)}
    rows = [(u, dt.datetime.combine(d, dt.time(rng.randrange(24)))) for d, users in active.items() for u in users for _ in range(2)]
    rows += [(None, rows[0][1]), (1, None)]
    rng.shuffle(rows)
    loads = [spark.createDataFrame(part, "user_id bigint, time timestamp_ntz") for part in (rows[::3], rows[1::3] + rows[2::3])]
    sketches = daily_user_sketches(loads[0]).unionByName(daily_user_sketches(loads[1]))
    found = {r["date"]: r for r in rolling_active_users(sketches).collect()}
    assert set(found) == {first + dt.timedelta(d) for d in range(51) if d < 48 or d == 50}
    for date, row in found.items():
        for span in (1, 7, 28):
            exact = len(set().union(*(active.get(date - dt.timedelta(age), ()) for age in range(span))))
            assert abs(row[f"users_{span}d"] - exact) <= 0.04 * exact
    assert rolling_active_users(daily_user_sketches(spark.createDataFrame([], FEED_ACTIONS))).count() == 0


def test_link_targets(spark):
    cases = {
        ("/a/b.html", "/c?d=1#e"): "/c?d=1", ("/a/b.html", "c.html"): "/a/c.html", ("", "c.html"): "/c.html", ("/a?b=/c", "d"): "/d",
        ("/a", "#top"): None, ("/a", "mailto:x@site.example"): None, ("/a", None): None, ("/a", "//site.example/b"): "/b",
        ("/a", " HTTPS://other.example/x "): "HTTPS://other.example/x",
    }
    table = spark.createDataFrame([(SITE + page, href) for page, href in cases], "page string, href string")
    found = [r[0] for r in table.select(link_target(F.col("page"), F.col("href"))).collect()]
    assert found == [t and (SITE + t if t[0] == "/" else t) for t in cases.values()]


def test_importance_solves_its_equations(spark):
    rng = random.Random(5)
    names = [f"{SITE}/{i}" for i in range(40)]
    # Pages 20 to 29 have no links, and 30 to 39 were never fetched.
    linked = {i: rng.choices(range(40), k=rng.randint(1, 9)) + [0] for i in range(20)}
    rows = [(i, names[i], "2024-01-01", 200, "".join(f'<a href="/{j}">x</a>' for j in linked.get(i, ())) or "none") for i in range(30)]
    rows += [(40, names[1], "2024-01-02", 500, None), (41, names[39], "2024-01-02", 404, None)]
    found = {r["url"]: r for r in page_importance(helpers.fetched(spark, rows), tolerance=1e-10).collect()}

    nodes = [n for n in names if n in found]
    assert len(nodes) == len(found) and set(names[:30]) | {names[39]} <= set(found)
    at = {n: i for i, n in enumerate(nodes)}
    moves = np.full((len(nodes), len(nodes)), 1 / len(nodes))
    for i, targets in linked.items():
        others = {names[j] for j in targets if j != i}
        if others:
            moves[at[names[i]]] = 0
            moves[at[names[i]], [at[n] for n in others]] = 1 / len(others)
    want = np.linalg.solve(np.eye(len(nodes)) - 0.85 * moves.T, np.full(len(nodes), 0.15 / len(nodes)))
    assert [found[n]["importance"] for n in nodes] == pytest.approx(want, abs=1e-8)
    assert found[names[0]]["links_in"] == 19 and found[names[1]]["fetched"] and not found[names[39]]["fetched"]


def test_importance_without_links(spark):
    alone = helpers.fetched(spark, [(1, f"{SITE}/a", "2024-01-01", 200, "text"), (2, f"{SITE}/b", "2024-01-01", 404, None)])
    assert {tuple(r) for r in page_importance(alone).collect()} == {(f"{SITE}/a", True, 0, 0.5), (f"{SITE}/b", False, 0, 0.5)}
    assert page_importance(alone.limit(0)).count() == 0
