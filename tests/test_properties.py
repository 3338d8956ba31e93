"""Property tests: random small logs (NULLs and repeated rows included)
against plain-Python computations and the laws tying the jobs together."""

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedlens.operators import audience, lifecycle, segments
from feedlens.schemas import FEED_ACTIONS, MESSAGE_ACTIONS

START = dt.datetime(2024, 1, 1)

feed_row = st.tuples(
    st.integers(1, 6),
    st.one_of(st.none(), st.integers(1, 4)),
    st.sampled_from([None, "view", "like", "View"]),
    st.integers(0, 30 * 24 - 1),
    st.sampled_from([None, 0, 1]),
    st.sampled_from([None, 13, 20, 35]),
    st.sampled_from([None, "iOS", "Android", "ios"]),
    st.sampled_from([None, "ads", "organic"]),
)
message_row = st.tuples(
    st.integers(1, 6),
    st.one_of(st.none(), st.integers(1, 7)),
    st.integers(0, 30 * 24 - 1),
    st.sampled_from([None, 0, 1]),
    st.sampled_from([None, 20, 21]),
    st.sampled_from([None, "iOS", "Android"]),
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def feed_df(spark, rows):
    data = [(u, p, a, START + dt.timedelta(hours=h), g, age, os, s) for u, p, a, h, g, age, os, s in rows]
    return spark.createDataFrame(data, FEED_ACTIONS)


def msg_df(spark, rows):
    data = [(u, r, START + dt.timedelta(hours=h), g, age, os) for u, r, h, g, age, os in rows]
    return spark.createDataFrame(data, MESSAGE_ACTIONS)


def monday(d):
    return d - dt.timedelta(days=d.weekday())


@SETTINGS
@given(rows=st.lists(feed_row, min_size=1, max_size=60))
def test_counts_match_python(spark, rows):
    fa = feed_df(spark, rows)
    users = defaultdict(set)
    likes, views = defaultdict(int), defaultdict(int)
    posts = defaultdict(lambda: [0, 0, set()])
    for u, p, a, h, *_ in rows:
        d = (START + dt.timedelta(hours=h)).date()
        users[d].add(u)
        likes[d] += a == "like"
        views[d] += a == "view"
        if p is not None:
            posts[p][0] += a == "view"
            posts[p][1] += a == "like"
            posts[p][2].add(u)
    assert {r.date: r.users for r in audience.daily_active_users(fa).collect()} == {d: len(s) for d, s in users.items()}
    assert {r.date: (r.likes, r.views) for r in audience.daily_likes_views(fa).collect()} == {
        d: (likes[d], views[d]) for d in users
    }
    got = {r.post_id: (r.views, r.likes, r.ctr, r.coverage) for r in audience.post_stats(fa).collect()}
    assert got == {p: (v, lk, (lk / v if v else None), len(us)) for p, (v, lk, us) in posts.items()}


@SETTINGS
@given(rows=st.lists(feed_row, min_size=1, max_size=60), as_of_day=st.integers(0, 35))
def test_flow_balances(spark, rows, as_of_day):
    fa = feed_df(spark, rows)
    as_of = START.date() + dt.timedelta(days=as_of_day)
    weeks = defaultdict(set)
    for u, _, _, h, *_ in rows:
        d = (START + dt.timedelta(hours=h)).date()
        if d <= as_of:
            weeks[monday(d)].add(u)
    flow = {(r.this_week, r.status): r.amount for r in lifecycle.weekly_user_flow(fa, as_of).collect()}
    for w, us in weeks.items():
        assert flow.get((w, "new"), 0) + flow.get((w, "old"), 0) == len(us)
        prev = weeks.get(w - dt.timedelta(days=7), set())
        assert flow.get((w, "old"), 0) == len(us & prev)
        if w - dt.timedelta(days=7) in weeks:
            assert flow.get((w, "gone"), 0) == -len(prev - us)
    skipped = monday(as_of) + dt.timedelta(days=7)
    assert all(w <= monday(as_of) for (w, s) in flow if s != "gone")
    assert (skipped, "gone") not in flow


@SETTINGS
@given(feed_rows=st.lists(feed_row, min_size=1, max_size=50), msg_rows=st.lists(message_row, max_size=30))
def test_segment_totals(spark, feed_rows, msg_rows):
    fa, ma = feed_df(spark, feed_rows), msg_df(spark, msg_rows)
    first, last = START.date(), START.date() + dt.timedelta(days=29)
    summary = segments.segment_summary_range(fa, ma, first, last).collect()
    per_day = defaultdict(lambda: [0, 0, 0])
    for u, p, a, h, *_ in feed_rows:
        d = (START + dt.timedelta(hours=h)).date()
        per_day[d][0] += a == "like"
        per_day[d][1] += a == "view"
    for u, r, h, *_ in msg_rows:
        d = (START + dt.timedelta(hours=h)).date()
        per_day[d][2] += r is not None
    gender = defaultdict(lambda: [0, 0, 0])
    for row in summary:
        if row.dimension == "gender":
            t = gender[row.event_date]
            t[0] += row.likes
            t[1] += row.views
            t[2] += row.messages_sent
    assert {d: tuple(v) for d, v in gender.items()} == {d: tuple(v) for d, v in per_day.items()}
    sent = segments.message_user_days(ma, first, last).collect()
    assert all(r.messages_received == r.users_received for r in sent)
    assert all(r.messages_received in (0, r.messages_sent + sum(
        1 for u, rc, h, *_ in msg_rows
        if u == r.user_id and rc is None and (START + dt.timedelta(hours=h)).date() == r.event_date
    )) for r in sent)


full_feed_row = st.tuples(
    st.integers(1, 6),
    st.one_of(st.none(), st.integers(1, 4)),
    st.sampled_from([None, "view", "like"]),
    st.integers(0, 5 * 24 - 1),
    st.sampled_from([0, 1]),
    st.sampled_from([13, 20, 35]),
    st.sampled_from(["iOS", "Android"]),
    st.sampled_from([None, "ads"]),
)
full_message_row = st.tuples(
    st.integers(1, 6),
    st.one_of(st.none(), st.integers(1, 7)),
    st.integers(0, 5 * 24 - 1),
    st.sampled_from([0, 1]),
    st.sampled_from([20, 21]),
    st.sampled_from(["iOS", "Android"]),
)


@SETTINGS
@given(feed_rows=st.lists(full_feed_row, min_size=1, max_size=40), msg_rows=st.lists(full_message_row, max_size=30))
def test_dimensions_have_equal_totals_without_null_attributes(spark, feed_rows, msg_rows):
    fa, ma = feed_df(spark, feed_rows), msg_df(spark, msg_rows)
    summary = segments.segment_summary_range(fa, ma, START.date(), START.date() + dt.timedelta(days=4)).collect()
    totals = defaultdict(lambda: defaultdict(lambda: [0] * 6))
    for r in summary:
        t = totals[r.event_date][r.dimension]
        for i, m in enumerate(["likes", "views", "messages_received", "messages_sent", "users_received", "users_sent"]):
            t[i] += r[m]
    for day_totals in totals.values():
        assert set(day_totals) == {"os", "gender", "age"}
        assert day_totals["os"] == day_totals["gender"] == day_totals["age"]
