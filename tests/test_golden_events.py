"""Hand-worked small event logs: expected values derived from the job
semantics, covering the cases the generated tables reach only rarely."""

import datetime as dt

import pytest

from feedlens.operators import audience, lifecycle, report, segments
from tests.helpers import feed, messages

D = dt.date

# Made-up event rows for the test.
FEED = """
user_id,post_id,action,time,gender,age,os,source
1,10,view,2024-01-01 10:00:00,1,20,iOS,ads
1,10,like,2024-01-02 10:00:00,1,20,iOS,ads
1,10,view,2024-01-16 00:00:00,1,20,iOS,ads
1,10,like,2024-01-16 23:59:59,1,20,iOS,ads
2,10,view,2024-01-01 11:00:00,0,35,Android,ads
2,11,view,2024-01-08 00:00:00,0,35,Android,ads
3,11,view,2024-01-01 12:00:00,0,13,Android,organic
3,12,like,2024-01-07 23:59:59,0,13,Android,organic
3,11,view,2024-01-10 09:00:00,0,13,Android,organic
3,11,view,2024-01-16 09:00:00,0,13,Android,organic
4,10,view,2024-01-17 00:00:00,1,60,iOS,organic
"""

MESSAGES = """
user_id,receiver_id,time,gender,age,os
1,2,2024-01-16 08:00:00,1,20,iOS
1,2,2024-01-16 08:01:00,1,20,iOS
1,6,2024-01-16 08:02:00,1,20,iOS
2,1,2024-01-16 09:00:00,0,35,Android
5,1,2024-01-16 10:00:00,1,21,iOS
2,5,2024-01-15 23:59:59,0,35,Android
"""

AS_OF = D(2024, 1, 17)


@pytest.fixture(scope="module")
def fa(spark):
    return feed(spark, FEED)


@pytest.fixture(scope="module")
def ma(spark):
    return messages(spark, MESSAGES)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_daily_active_users(fa):
    got = as_dict(audience.daily_active_users(fa), "date", "users")
    assert got == {
        D(2024, 1, 1): 3, D(2024, 1, 2): 1, D(2024, 1, 7): 1, D(2024, 1, 8): 1,
        D(2024, 1, 10): 1, D(2024, 1, 16): 2, D(2024, 1, 17): 1,
    }


def test_weekly_and_monthly_active_users(fa):
    weeks = [(r.week, r.users) for r in audience.weekly_active_users(fa).collect()]
    assert weeks == [(D(2024, 1, 1), 3), (D(2024, 1, 15), 3), (D(2024, 1, 8), 2)]
    months = [tuple(r) for r in audience.monthly_active_users(fa).collect()]
    assert months == [(D(2024, 1, 1), 4, "January")]


def test_post_ranking(fa):
    got = [tuple(r) for r in audience.post_ranking(fa).collect()]
    assert got == [(10, 4, 2, 0.5, 3), (12, 0, 1, None, 1), (11, 4, 0, 0.0, 2)]


def test_weekly_user_flow(fa):
    got = {(r.this_week, r.status): r.amount for r in lifecycle.weekly_user_flow(fa, AS_OF).collect()}
    assert got == {
        (D(2024, 1, 1), "new"): 3,
        (D(2024, 1, 8), "old"): 2,
        (D(2024, 1, 8), "gone"): -1,
        (D(2024, 1, 15), "new"): 2,
        (D(2024, 1, 15), "old"): 1,
        (D(2024, 1, 15), "gone"): -1,
    }


def test_user_flow_matrix_has_nulls_for_missing_statuses(fa):
    m = {r.this_week: (r.gone, r.new, r.old) for r in lifecycle.user_flow_matrix(lifecycle.weekly_user_flow(fa, AS_OF)).collect()}
    assert m[D(2024, 1, 1)] == (None, 3, None)
    assert m[D(2024, 1, 15)] == (-1, 2, 1)


def test_source_retention(fa):
    got = {(r.source, r.days): r.rate for r in lifecycle.source_retention(fa, D(2024, 1, 1)).collect()}
    assert got == {
        ("ads", 0): 100.0, ("ads", 1): 50.0, ("ads", 7): 50.0, ("ads", 15): 50.0,
        ("organic", 0): 100.0, ("organic", 6): 100.0, ("organic", 9): 100.0, ("organic", 15): 100.0,
    }


def test_user_message_activity_is_sender_side(ma):
    got = {r.user_id: (r.messages_sent, r.messages_received, r.users_sent, r.users_received)
           for r in segments.user_message_activity(ma, AS_OF).collect()}
    assert got == {1: (3, 3, 2, 3), 2: (1, 1, 1, 1), 5: (1, 0, 1, 0)}


def test_user_inbound_messages(ma):
    got = {r.user_id: (r.messages_received, r.users_received) for r in segments.user_inbound_messages(ma, AS_OF).collect()}
    assert got == {1: (2, 2), 2: (2, 1), 6: (1, 1)}


def test_kpi_window_and_digest(fa):
    kpis = {r.date: (r.dau, r.likes, r.views, r.ctr) for r in report.kpi_window(fa, AS_OF).collect()}
    assert kpis[D(2024, 1, 10)] == (1, 0, 1, 0.0)
    assert kpis[D(2024, 1, 16)] == (2, 1, 2, 0.5)
    digest = report.kpi_digest(report.kpi_latest(report.kpi_window(fa, AS_OF))).collect()
    assert len(digest) == 1 and digest[0].date == D(2024, 1, 16)
    assert digest[0].text == "Report for 2024-01-16\nDAU: 2\nViews: 2\nLikes: 1\nCTR: 50.0000%"


def test_segment_summary(fa, ma):
    got = sorted(tuple(r)[1:] for r in segments.segment_summary(fa, ma, AS_OF).collect())
    assert got == sorted([
        ("age", "13", 0, 1, 0, 0, 0, 0),
        ("age", "20", 1, 1, 3, 3, 3, 2),
        ("age", "21", 0, 0, 0, 1, 0, 1),
        ("age", "35", 0, 0, 1, 1, 1, 1),
        ("gender", "female", 0, 1, 1, 1, 1, 1),
        ("gender", "male", 1, 1, 3, 4, 3, 3),
        ("os", "Android", 0, 1, 1, 1, 1, 1),
        ("os", "iOS", 1, 1, 3, 4, 3, 3),
    ])
    assert {r.event_date for r in segments.segment_summary(fa, ma, AS_OF).collect()} == {D(2024, 1, 16)}


def test_report_row(fa):
    rows = report.kpi_report(report.kpi_window(fa, AS_OF)).collect()
    assert len(rows) == 1
    assert rows[0].report_date == D(2024, 1, 16)
    series = [(p.metric, p.date, p.value) for p in rows[0].series]
    assert series == sorted(series, key=lambda x: (x[0], x[1]))
    assert ("ctr", D(2024, 1, 16), 0.5) in series and ("dau", D(2024, 1, 10), 1.0) in series


def test_empty_window_gives_no_report(fa):
    empty = report.kpi_window(fa, D(2030, 1, 1))
    assert report.kpi_report(empty).count() == 0
    assert report.kpi_latest(empty).count() == 0
    assert report.kpi_series(empty).count() == 0
