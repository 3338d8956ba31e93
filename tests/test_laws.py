"""Laws that tie the jobs together, checked on the sf0.01 tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens import runs
from feedlens.operators import audience, lifecycle, report, segments
from feedlens.plans import report_jobs
from feedlens.sources import tables
from tests.compare import canon

AS_OF = dt.date(2024, 4, 17)


@pytest.fixture(scope="module")
def fa(spark, sf001):
    return tables.feed_actions(spark, sf001)


@pytest.fixture(scope="module")
def ma(spark, sf001):
    return tables.message_actions(spark, sf001)


def test_weekly_flow_balances_with_weekly_active_users(fa):
    flow = {(r.this_week, r.status): r.amount for r in lifecycle.weekly_user_flow(fa, AS_OF).collect()}
    wau = {r.week: r.users for r in audience.weekly_active_users(fa.where(F.to_date("time") <= AS_OF)).collect()}
    for w, users in wau.items():
        assert flow.get((w, "new"), 0) + flow.get((w, "old"), 0) == users
        prev = w - dt.timedelta(days=7)
        if prev in wau:
            assert flow.get((w, "old"), 0) - flow.get((w, "gone"), 0) == wau[prev]
    assert all(k[0] <= AS_OF for k in flow if k[1] != "gone")


def test_retention_rates_are_percentages_of_the_peak(fa):
    rates = lifecycle.retention_all_cohorts(fa).collect()
    assert all(0 < r.rate <= 100 for r in rates)
    peaks = {}
    for r in rates:
        peaks[(r.cohort_date, r.source)] = max(peaks.get((r.cohort_date, r.source), 0), r.rate)
    assert set(peaks.values()) == {100.0}


def test_one_cohort_of_the_matrix_equals_source_retention(fa):
    c = dt.date(2024, 4, 1)
    one = {(r.source, r.days): r.rate for r in lifecycle.source_retention(fa, c).collect()}
    matrix = {(r.source, r.days): r.rate for r in lifecycle.retention_all_cohorts(fa).where(F.col("cohort_date") == c).collect()}
    assert one == matrix


def test_message_laws(ma):
    sent = segments.user_message_activity(ma, AS_OF)
    assert sent.where(F.col("messages_received") != F.col("users_received")).count() == 0
    inbound = segments.user_inbound_messages(ma, AS_OF)
    assert inbound.agg(F.sum("messages_received")).first()[0] == sent.agg(F.sum("messages_sent")).first()[0]


def test_true_inbound_summary_totals(fa, ma):
    out = segments.segment_summary_true_inbound(fa, ma, AS_OF)
    d = AS_OF - dt.timedelta(days=1)
    day_rows = ma.where(F.to_date("time") == d)
    senders = set(r.user_id for r in day_rows.collect()) | set(r.user_id for r in fa.where(F.to_date("time") == d).collect())
    addressed = day_rows.where(F.col("receiver_id").isin(list(senders))).count()
    got = out.where(F.col("dimension") == "gender").agg(F.sum("messages_received")).first()[0]
    assert got == addressed
    plain = {(r.dimension, r.dimension_value): (r.likes, r.views, r.messages_sent, r.users_sent)
             for r in segments.segment_summary(fa, ma, AS_OF).collect()}
    mine = {(r.dimension, r.dimension_value): (r.likes, r.views, r.messages_sent, r.users_sent) for r in out.collect()}
    assert {k: v for k, v in mine.items() if k in plain} == plain


def test_report_row_agrees_with_digest_and_series(spark, fa, scratch):
    row = report_jobs.daily_kpi_report(spark, fa, AS_OF, f"{scratch}/outbox").collect()
    assert len(row) == 1
    kpis = report.kpi_window(fa, AS_OF)
    digest = report.kpi_digest(report.kpi_latest(kpis)).first()
    assert (row[0].report_date, row[0].text) == (digest.date, digest.text)
    series = sorted((p.metric, p.date, canon(p.value)) for p in row[0].series)
    assert [(p.metric, p.date, canon(p.value)) for p in row[0].series] == series
    assert series == sorted((r.metric, r.date, canon(r.value)) for r in report.kpi_series(kpis).collect())


def test_dashboard_refresh_equals_the_single_jobs(spark, sf001, fa, scratch):
    target = f"{scratch}/dash"
    counts = {r.dataset: r.rows for r in runs.dashboard_refresh(spark, sf001, AS_OF, target).collect()}
    assert set(counts) == {"dau", "wau", "mau", "daily_activity", "top_posts", "user_flow", "retention"}

    def same(name, df):
        stored = sorted((tuple(canon(v) for v in r) for r in spark.read.parquet(f"{target}/{name}").collect()), key=str)
        assert stored == sorted((tuple(canon(v) for v in r) for r in df.collect()), key=str)

    same("dau", audience.daily_active_users(fa))
    same("wau", audience.weekly_active_users(fa))
    same("mau", audience.monthly_active_users(fa))
    same("daily_activity", audience.daily_likes_views(fa))
    same("top_posts", audience.top_posts(fa, 5))
    same("user_flow", lifecycle.weekly_user_flow(fa, AS_OF))
    same("retention", lifecycle.source_retention(fa, runs.default_cohort_date(AS_OF)))
