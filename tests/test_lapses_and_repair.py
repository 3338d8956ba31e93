"""Lapses over many small batches with late rows, and the laws of the repaired store."""

import datetime as dt
import random

from feedlens.operators.crawl import page_store_repair
from feedlens.schemas import FEED_ACTIONS
from feedlens.streaming import lapses
from tests import helpers


def expected(rows):
    latest, out = max(t for _, t in rows), set()
    for user in {u for u, _ in rows}:
        times = sorted({t for u, t in rows if u == user})
        for t, after in zip(times, [*times[1:], None]):
            if (after or latest) >= t + dt.timedelta(days=7):
                out.add((user, t, after))
    return out


def test_late_rows_and_restarts(spark, scratch):
    rng = random.Random(3)
    start = dt.datetime(2024, 3, 4)
    rows = [(rng.randint(1, 12), start + dt.timedelta(hours=rng.randint(0, 24 * 80))) for _ in range(130)]
    rows += [(50, start), (50, start + dt.timedelta(days=7)), (51, start), (51, start + dt.timedelta(days=7, microseconds=-1))]
    rng.shuffle(rows)  # so most rows arrive after later ones
    seen = []
    for i in range(0, len(rows), 45):
        part = rows[i : i + 45] + rows[:3]
        seen += part
        spark.createDataFrame([(u, 1, "view", t, 1, 20, "iOS", "ads") for u, t in part], FEED_ACTIONS).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        for _ in range(2):  # the second start finds nothing new
            lapses.stream_lapsed_users(spark, f"{scratch}/feed", f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
        assert sorted(map(tuple, lapses.lapsed_users(spark, f"{scratch}/out").collect()), key=str) == sorted(expected(seen), key=str)
        if i == 45:
            assert lapses.merge_stretches(spark, f"{scratch}/out") == 1
            assert {tuple(r) for r in lapses.lapsed_users(spark, f"{scratch}/out").collect()} == expected(seen)


def test_repaired_store(spark):
    log = helpers.fetched(spark, [
        (1, "u/a", "2024-06-01", 200, "old"), (2, "u/a", "2024-06-02", 200, "new"), (3, "u/a", "2024-06-03", 500, None),
        (4, "u/b", "2024-06-01", 200, ""), (5, "u/c", "2024-06-01", 200, "other"), (6, "u/a", "2024-06-02", 200, "newest"),
    ])
    store = helpers.store(spark, [
        ("scores", "a", "u/a", ""), ("scores", "a", "u/a", ""), ("scores", "b", "u/b", ""), ("scores", "c", "u/c", "kept"),
        ("scores", "c", "u/c", "kept"), ("standings", "a", "u/a", ""), ("standings", ".notes", None, "x"), ("standings", "y", None, ""),
    ])
    repaired = page_store_repair(store, log)
    want = {("scores", "a", "u/a", "newest"), ("scores", "c", "u/c", "kept"), ("standings", "a", "u/a", "newest"), ("standings", ".notes", None, "x")}
    assert sorted(map(tuple, repaired.collect()), key=str) == sorted(want, key=str)
    assert {tuple(r) for r in page_store_repair(repaired, log).collect()} == want
