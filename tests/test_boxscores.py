"""Box-score parsing and the win model, on box-score pages made up for the
test: team strength decides every game, so form from earlier games should
predict later winners well."""

import datetime as dt
import random

from feedlens.operators import boxscores
from tests.helpers import store


def page(away, home, away_periods, home_periods):
    line = " ".join(str(x) for x in away_periods + home_periods)
    return (
        f"<html><head><title>{away} at {home} box score</title></head><body>"
        f'<div id="content"><h1>x</h1><div class="linescore">{line}</div>'
        "<table><tr><th><a href='/players/1.html'>P</a></th><td>1</td></tr></table></div></body></html>"
    )


def made_up_archive(n_games=400, seed=7):
    rng = random.Random(seed)
    teams = {f"Team {c}": s for c, s in zip("ABCDEFGH", [30, 25, 20, 15, 10, 5, 2, 0])}
    names = list(teams)
    rows = []
    day = dt.date(2001, 1, 1)
    for i in range(n_games):
        home, away = rng.sample(names, 2)
        base = [rng.randint(18, 26) for _ in range(8)]
        away_p, home_p = base[:4], base[4:]
        away_p[0] += teams[away]
        home_p[0] += teams[home]
        if sum(away_p) == sum(home_p):
            home_p[3] += 1
        d = day + dt.timedelta(days=i // 4)
        name = f"zz9{d:%Y%m%d}{i:06d}.html"
        rows.append(("scores", name, f"https://example.test/boxscores/{name}", page(away, home, away_p, home_p)))
    rows.append(("scores", "broken.html", None, "<html>no title</html>"))
    rows.append(("scores", "empty.html", None, ""))
    rows.append(("standings", "zz9_2001_games.html", None, page("X", "Y", [1], [2])))
    return rows


def test_parse_games(spark):
    rows = [("scores", "ab120010203000001.html", None, page("Red Owls", "Blue &amp; Gold", [20, 21, 22, 23], [30, 1, 2, 3]))]
    g = boxscores.box_score_games(store(spark, rows)).collect()
    assert len(g) == 1
    r = g[0]
    assert (r.league, r.game_date, r.away_team, r.home_team, r.away_points, r.home_points, r.home_win) == (
        "ab1", dt.date(2001, 2, 3), "Red Owls", "Blue & Gold", 86, 36, False
    )


def test_form_uses_only_earlier_games(spark):
    rows = made_up_archive(40)
    games = boxscores.box_score_games(store(spark, rows))
    form = {(r.game_id, r.team): r for r in boxscores.team_form(games, window=3).collect()}
    by_team = {}
    for g in sorted(games.collect(), key=lambda g: (g.game_date, g.game_id)):
        for team, won in ((g.home_team, g.home_win), (g.away_team, not g.home_win)):
            earlier = by_team.setdefault(team, [])
            f = form[(g.game_id, team)]
            assert f.games == len(earlier[-3:])
            if earlier:
                assert abs(f.form - sum(earlier[-3:]) / len(earlier[-3:])) < 1e-9
            else:
                assert f.form is None
            earlier.append(1.0 if won else 0.0)


def test_held_out_accuracy(spark):
    rows = made_up_archive()
    preds = boxscores.boxscore_win_model(store(spark, rows), cutoff=dt.date(2001, 3, 12)).collect()
    assert len(preds) == 400 - 70 * 4
    assert all(p.game_date >= dt.date(2001, 3, 12) for p in preds)
    accuracy = sum(p.predicted_winner == p.actual_winner for p in preds) / len(preds)
    assert accuracy >= 0.8
