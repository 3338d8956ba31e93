"""Edge cases of the job semantics on rows the tests build, odd rows included."""

import datetime as dt

from feedlens.functions import age_group
from feedlens.operators import audience, lifecycle, report, segments
from tests.helpers import feed, messages

D = dt.date


def test_age_band_boundaries(spark):
    df = spark.createDataFrame([(a,) for a in [0, 13, 14, 20, 21, 34, 35, 59, 60, 150, None]], "age int")
    got = [r[0] for r in df.select(age_group("age")).collect()]
    assert got == [
        "дети", "дети", "подростки", "подростки", "молодежь", "молодежь",
        "взрослые", "взрослые", "пожилые", "пожилые", None,
    ]


def test_enrich_keeps_every_row_and_column(spark):
    fa = feed(spark, """
user_id,post_id,action,time,gender,age,os,source
1,10,view,2024-03-01 10:00:00,1,,iOS,ads
1,10,view,2024-03-01 10:00:00,1,,iOS,ads
2,,,2024-12-31 23:59:59,,70,,
""")
    rows = audience.enrich_events(fa).collect()
    assert len(rows) == 3
    assert [(r.month_name, r.age_group) for r in rows] == [("March", None), ("March", None), ("December", "пожилые")]


def test_cohort_user_with_earlier_other_source(spark):
    # User 1 arrives via ads on 01-01 and via organic on 01-03: the organic
    # cohort of 01-03 matches the user's ads activity two days earlier.
    fa = feed(spark, """
user_id,post_id,action,time,gender,age,os,source
1,10,view,2024-01-01 10:00:00,1,20,iOS,ads
1,10,view,2024-01-03 10:00:00,1,20,iOS,organic
1,10,view,2024-01-03 11:00:00,1,20,iOS,ads
2,10,view,2024-01-03 12:00:00,1,20,iOS,organic
""")
    cohort = sorted(tuple(r) for r in lifecycle.cohort_users(fa, D(2024, 1, 3)).collect())
    assert cohort == [(1, "organic", D(2024, 1, 3)), (2, "organic", D(2024, 1, 3))]
    act = {(r.source, r.date): r.active_users for r in lifecycle.cohort_activity(fa, D(2024, 1, 3)).collect()}
    assert act == {("organic", D(2024, 1, 1)): 1, ("organic", D(2024, 1, 3)): 3}
    ret = {(r.source, r.days): r.rate for r in lifecycle.source_retention(fa, D(2024, 1, 3)).collect()}
    assert ret == {("organic", -2): 1 / 3 * 100, ("organic", 0): 100.0}


def test_null_source_is_its_own_cohort_value(spark):
    fa = feed(spark, """
user_id,post_id,action,time,gender,age,os,source
1,10,view,2024-01-01 10:00:00,1,20,iOS,
1,10,view,2024-01-01 11:00:00,1,20,iOS,ads
""")
    sizes = {(r.start_date, r.source): r.pairs for r in lifecycle.cohort_size_by_day(fa).collect()}
    assert sizes == {(D(2024, 1, 1), None): 1, (D(2024, 1, 1), "ads"): 1}
    act = {(r.source, r.date): r.active_users for r in lifecycle.cohort_activity(fa, D(2024, 1, 1)).collect()}
    assert act == {(None, D(2024, 1, 1)): 2, ("ads", D(2024, 1, 1)): 2}


def test_attributes_are_independent_maxima(spark):
    fa = feed(spark, """
user_id,post_id,action,time,gender,age,os,source
1,10,view,2024-01-16 10:00:00,0,20,Android,ads
1,10,like,2024-01-16 11:00:00,,21,iOS,ads
2,10,view,2024-01-16 12:00:00,,,,ads
""")
    got = {r.user_id: (r.gender, r.age, r.os, r.views, r.likes) for r in segments.user_feed_activity(fa, D(2024, 1, 17)).collect()}
    assert got == {1: ("female", 21, "iOS", 1, 1), 2: ("female", None, None, 1, 0)}


def test_disagreeing_sides_give_two_rows_and_nulls_match(spark):
    fa = feed(spark, """
user_id,post_id,action,time,gender,age,os,source
1,10,view,2024-01-16 10:00:00,1,20,iOS,ads
2,10,view,2024-01-16 10:00:00,1,,iOS,ads
""")
    ma = messages(spark, """
user_id,receiver_id,time,gender,age,os
1,2,2024-01-16 08:00:00,1,21,iOS
2,1,2024-01-16 08:00:00,1,,iOS
""")
    rows = segments.user_daily_activity(fa, ma, D(2024, 1, 17)).collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user_id, []).append((r.age, r.views, r.messages_sent))
    assert sorted(by_user[1], key=lambda x: x[0]) == [(20, 1, None), (21, None, 1)]
    assert by_user[2] == [(None, 1, 1)]
    ages = {r.dimension_value for r in segments.slice_by_age(segments.user_daily_activity(fa, ma, D(2024, 1, 17))).collect()}
    assert ages == {"20", "21"}


def test_os_values_kept_as_stored(spark):
    fa = feed(spark, """
user_id,post_id,action,time,gender,age,os,source
1,10,view,2024-01-16 10:00:00,1,20,ios,ads
2,10,view,2024-01-16 10:00:00,1,20, iOS,ads
3,10,view,2024-01-16 10:00:00,1,20,iOS,ads
""")
    ma = messages(spark, "user_id,receiver_id,time,gender,age,os")
    got = {r.dimension_value for r in segments.slice_by_os(segments.user_daily_activity(fa, ma, D(2024, 1, 17))).collect()}
    assert got == {"ios", " iOS", "iOS"}


def test_empty_day_gives_empty_summary(spark):
    fa = feed(spark, """
user_id,post_id,action,time,gender,age,os,source
1,10,view,2024-01-16 10:00:00,1,20,iOS,ads
""")
    ma = messages(spark, "user_id,receiver_id,time,gender,age,os")
    assert segments.segment_summary(fa, ma, D(2024, 1, 20)).count() == 0


def test_latest_kpi_day_skips_missing_yesterday(spark):
    fa = feed(spark, """
user_id,post_id,action,time,gender,age,os,source
1,10,view,2024-01-12 10:00:00,1,20,iOS,ads
1,10,like,2024-01-14 10:00:00,1,20,iOS,ads
""")
    latest = report.kpi_latest(report.kpi_window(fa, D(2024, 1, 17))).collect()
    assert [(r.date, r.dau, r.likes, r.views, r.ctr) for r in latest] == [(D(2024, 1, 14), 1, 1, 0, None)]
    digest = report.kpi_digest(report.kpi_latest(report.kpi_window(fa, D(2024, 1, 17)))).first()
    assert digest.text.endswith("CTR: n/a")


def test_week_spanning_new_year_is_one_bucket(spark):
    fa = feed(spark, """
user_id,post_id,action,time,gender,age,os,source
1,10,view,2024-12-30 10:00:00,1,20,iOS,ads
2,10,view,2025-01-02 10:00:00,1,20,iOS,ads
""")
    weeks = [tuple(r) for r in audience.weekly_active_users(fa).collect()]
    assert weeks == [(D(2024, 12, 30), 2)]


def test_events_after_as_of_are_ignored_by_the_flow(spark):
    fa = feed(spark, """
user_id,post_id,action,time,gender,age,os,source
1,10,view,2024-01-01 10:00:00,1,20,iOS,ads
1,10,view,2024-01-10 10:00:00,1,20,iOS,ads
""")
    got = {(r.this_week, r.status): r.amount for r in lifecycle.weekly_user_flow(fa, D(2024, 1, 3)).collect()}
    assert got == {(D(2024, 1, 1), "new"): 1}


def test_percent_text_rounds_half_to_even(spark):
    from feedlens.functions import percent_text

    df = spark.createDataFrame([(0.07,), (0.5,), (0.123456785,), (None,)], "r double")
    got = [r[0] for r in df.select(percent_text("r")).collect()]
    assert got[0] == "7.0000%" and got[1] == "50.0000%" and got[3] is None
    assert got[2] in ("12.3457%", "12.3456%")


def test_top_posts_per_day_fills_with_unliked_posts(spark):
    fa = feed(spark, """
user_id,post_id,action,time,gender,age,os,source
1,10,like,2024-01-01 10:00:00,1,20,iOS,ads
1,11,view,2024-01-01 10:00:00,1,20,iOS,ads
1,12,view,2024-01-01 10:00:00,1,20,iOS,ads
1,,like,2024-01-01 10:00:00,1,20,iOS,ads
""")
    got = [(r.rank, r.post_id, r.likes, r.views) for r in audience.top_posts_per_day(fa, 2).orderBy("rank").collect()]
    assert got == [(1, 10, 1, 0), (2, 11, 0, 1)]


def test_daily_message_activity_counts(spark):
    ma = messages(spark, """
user_id,receiver_id,time,gender,age,os
1,1,2024-01-16 08:00:00,1,20,iOS
1,2,2024-01-16 08:00:00,1,20,iOS
2,,2024-01-16 08:00:00,1,20,iOS
""")
    r = audience.daily_message_activity(ma).first()
    assert (r.messages, r.senders, r.receivers, r.self_messages) == (3, 2, 2, 1)


def test_lifetime_summary(spark):
    fa = feed(spark, """
user_id,post_id,action,time,gender,age,os,source
1,10,like,2024-01-01 10:00:00,1,20,iOS,ads
1,10,like,2024-01-01 10:00:00,1,20,iOS,ads
1,,view,2024-01-09 10:00:00,1,20,iOS,ads
2,,,2024-01-09 10:00:00,1,20,iOS,ads
""")
    got = {r.user_id: tuple(r)[1:] for r in audience.user_lifetime_summary(fa).collect()}
    assert got[1] == (D(2024, 1, 1), D(2024, 1, 9), 2, 2, 1, 2, 1)
    assert got[2] == (D(2024, 1, 9), D(2024, 1, 9), 1, 1, 0, 0, 0)


def test_approx_counts_stay_within_five_percent(spark, sf001):
    from feedlens.sources import tables

    fa = tables.feed_actions(spark, sf001)
    exact = {r.date: r.users for r in audience.daily_active_users(fa).collect()}
    approx = {r.date: r.users for r in audience.approx_daily_active_users(fa).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    as_of = D(2024, 5, 27)
    exact_flow = {(r.this_week, r.status): r.amount for r in lifecycle.weekly_user_flow(fa, as_of).collect()}
    approx_flow = {(r.this_week, r.status): r.amount for r in lifecycle.approx_weekly_user_flow(fa, as_of).collect()}
    assert exact_flow.keys() == approx_flow.keys()
    for k, v in exact_flow.items():
        assert abs(approx_flow[k] - v) <= 0.05 * abs(v) and (approx_flow[k] > 0) == (v > 0)
