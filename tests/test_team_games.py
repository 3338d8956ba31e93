"""Team results, recent averages and their ranking, on pages made up for the
test and against a plain Python version."""

import datetime as dt
import random
from statistics import mean

from feedlens.operators import team_games

FIRST = dt.date(2022, 1, 1)


def page(day, visitor, home, visitor_pts, home_pts, ast=""):
    def table(side, team, pts):
        return (
            f'<TABLE class="{side} wide" id="{team}"><tr><td data-stat="pts">1</td></tr>'
            f'<tr class="totals"><th>Totals</th><td data-stat="ast">{ast}</td><td data-stat="pts">{pts}</td></tr></TABLE>'
        )

    date = f'<time datetime="{day}">x</time>' if day else ""
    return f"<html>{date}<!-- {table('home', 'ghost', 7)} -->{table('visitor', visitor, visitor_pts)}{table('home', home, home_pts)}</html>"


def frame(spark, rows):
    return spark.createDataFrame(rows, "file_name string, html string")


def test_pages_give_two_rows_or_none(spark):
    day = dt.date(2022, 3, 4)
    good = ("a.html", page(day, "V", "H", 90, 101))
    rows = [good, good, ("b.html", page(None, "V", "H", 1, 2)), ("c.html", page(day, "V", "H", "", 2)), ("d.html", ""), ("e.html", None)]
    found = team_games.boxscore_team_games(frame(spark, rows)).collect()
    assert {(r.file_name, r.date, r.team, r.opponent, r.is_home, r.ast, r.pts, r.opponent_pts, r.won) for r in found} == {
        ("a.html", day, "V", "H", False, None, 90, 101, False),
        ("a.html", day, "H", "V", True, None, 101, 90, True),
    }
    assert len(found) == 2


def test_recent_averages_and_ranking(spark):
    rng = random.Random(5)
    rows = []
    for i in range(150):  # several games share a date, some of them by the same team
        visitor, home = rng.sample("ABCDE", 2)
        rows.append((f"{i:03}.html", page(FIRST + dt.timedelta(days=i // 4), visitor, home, rng.randint(80, 99), rng.randint(80, 99), rng.choice(["", 5, 9]))))
    games = team_games.boxscore_team_games(frame(spark, rows))
    played = games.collect()
    recent = {(r.file_name, r.team): r for r in team_games.rolling_team_predictors(games).collect()}
    assert len(recent) == len(played) == 300
    for g in played:
        before = sorted((x for x in played if x.team == g.team and x.date < g.date), key=lambda x: (x.date, x.file_name))[-10:]
        r = recent[g.file_name, g.team]
        assert (r.date, r.games) == (g.date, len(before))
        assert r.avg_pts == (mean(x.pts for x in before) if before else None)
        asts = [x.ast for x in before if x.ast is not None]
        assert r.avg_ast == (mean(asts) if asts else None)
        assert r.win_share == (mean(x.won for x in before) if before else None)

    ranking = team_games.predictor_selection(games, "2022-02-01").orderBy("rank").collect()
    homes = [g for g in played if g.is_home and g.date < dt.date(2022, 2, 1)]
    pairs = [(recent[g.file_name, g.team], recent[g.file_name, g.opponent]) for g in homes]
    assert [r["rank"] for r in ranking] == list(range(1, 11))
    known = [r for r in ranking if r.correlation is not None]
    assert ranking[: len(known)] == known == sorted(known, key=lambda r: (-abs(r.correlation), r.predictor))
    assert {r.games for r in ranking if r.predictor == "avg_pts"} == {sum(h.games == v.games == 10 for h, v in pairs)}
    assert all(r.correlation is None and r.games == 0 for r in ranking if r.predictor == "avg_fg")


def test_ranking_without_games(spark):
    games = team_games.boxscore_team_games(frame(spark, []))
    assert [(r.games, r.correlation) for r in team_games.predictor_selection(games).collect()] == [(0, None)] * 10
