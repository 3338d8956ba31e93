"""Every job that SQL can state, compared with its reference SQL at sf0.01."""

import os

import pytest

from feedlens import runs
from feedlens.operators import audience, crawl, lifecycle, report, segments, visits
from feedlens.plans import event_log_load
from feedlens.streaming import lapses
from tests.compare import compare, duck

FLOW = {"as_of": runs.AS_OF_SQL, "next_monday": runs.NEXT_MONDAY_SQL}
COHORT = {"cohort_date": runs.COHORT_DATE_SQL}
KPI = {"first": runs.WINDOW_FIRST_SQL, "last": runs.YESTERDAY_SQL}
DAY = {"first": runs.YESTERDAY_SQL, "last": runs.YESTERDAY_SQL}
SPAN = {"first": runs.LOG_FIRST_SQL, "last": runs.LOG_LAST_SQL}
AUDIT = {"first": runs.HISTORY_FIRST_SQL, "last": runs.HISTORY_LAST_SQL}

CASES = [
    ("enrich_events", runs.enrich_events, audience.ENRICH_EVENTS_SQL, False),
    ("daily_active_users", runs.daily_active_users, audience.DAILY_ACTIVE_USERS_SQL, False),
    ("weekly_active_users", runs.weekly_active_users, audience.WEEKLY_ACTIVE_USERS_SQL, True),
    ("monthly_active_users", runs.monthly_active_users, audience.MONTHLY_ACTIVE_USERS_SQL, True),
    ("daily_likes_views", runs.daily_likes_views, audience.DAILY_LIKES_VIEWS_SQL, False),
    ("daily_app_audience", runs.daily_app_audience, audience.DAILY_APP_AUDIENCE_SQL, False),
    ("post_ranking", runs.post_ranking, audience.POST_RANKING_SQL, True),
    ("top_posts", runs.top_posts, audience.TOP_POSTS_SQL.format(k=5), True),
    ("dau_by_age_group", runs.dau_by_age_group, audience.DAU_BY_AGE_GROUP_SQL, False),
    ("monthly_users_by_age_group", runs.monthly_users_by_age_group, audience.MONTHLY_USERS_BY_AGE_GROUP_SQL, False),
    ("dau_by_source", runs.dau_by_source, audience.DAU_BY_SOURCE_SQL, False),
    ("daily_ctr_by_os", runs.daily_ctr_by_os, audience.DAILY_CTR_BY_OS_SQL, False),
    ("weekly_kpis", runs.weekly_kpis, audience.WEEKLY_KPIS_SQL, False),
    ("daily_message_activity", runs.daily_message_activity, audience.DAILY_MESSAGE_ACTIVITY_SQL, False),
    ("top_posts_per_day", runs.top_posts_per_day, audience.TOP_POSTS_PER_DAY_SQL.format(k=5), False),
    ("user_lifetime_summary", runs.user_lifetime_summary, audience.USER_LIFETIME_SUMMARY_SQL, False),
    ("season_seed_urls", runs.season_seed_urls, crawl.SEASON_SEED_URLS_SQL.format(first=1994, last=2023), False),
    ("fetch_resolution", runs.fetch_resolution, crawl.FETCH_RESOLUTION_SQL, False),
    ("select_standings_pages", runs.select_standings_pages, crawl.SELECT_STANDINGS_PAGES_SQL, False),
    ("crawl_progress", runs.crawl_progress, crawl.CRAWL_PROGRESS_SQL, False),
    ("churned_users", runs.churned_users, lifecycle.CHURNED_USERS_SQL.format(**FLOW), False),
    ("new_and_retained_users", runs.new_and_retained_users, lifecycle.NEW_AND_RETAINED_USERS_SQL.format(**FLOW), False),
    ("weekly_user_flow", runs.weekly_user_flow, lifecycle.WEEKLY_USER_FLOW_SQL.format(**FLOW), True),
    ("user_flow_matrix", runs.user_flow_matrix, lifecycle.USER_FLOW_MATRIX_SQL.format(**FLOW), False),
    ("cohort_users", runs.cohort_users, lifecycle.COHORT_USERS_SQL.format(**COHORT), False),
    ("cohort_activity", runs.cohort_activity, lifecycle.COHORT_ACTIVITY_SQL.format(**COHORT), False),
    ("source_retention", runs.source_retention, lifecycle.SOURCE_RETENTION_SQL.format(**COHORT), False),
    ("retention_all_cohorts", runs.retention_all_cohorts, lifecycle.RETENTION_ALL_COHORTS_SQL, False),
    ("cohort_size_by_day", runs.cohort_size_by_day, lifecycle.COHORT_SIZE_BY_DAY_SQL, False),
    ("kpi_window", runs.kpi_window, report.KPI_WINDOW_SQL.format(**KPI), False),
    ("kpi_latest", runs.kpi_latest, report.KPI_LATEST_SQL.format(**KPI), False),
    ("kpi_digest", runs.kpi_digest, report.KPI_DIGEST_SQL.format(**KPI), False),
    ("kpi_series", runs.kpi_series, report.KPI_SERIES_SQL.format(**KPI), False),
    ("daily_kpi_report", runs.daily_kpi_report, report.KPI_REPORT_SQL.format(**KPI), False),
    ("kpi_alerts", runs.kpi_alerts, report.KPI_ALERTS_SQL, False),
    ("page_store_repair", runs.page_store_repair, crawl.PAGE_STORE_REPAIR_SQL, False),
    ("stream_lapsed_users", runs.stream_lapsed_users, lapses.LAPSED_USERS_SQL, False),
    ("user_sessions", runs.user_sessions, visits.USER_SESSIONS_SQL, False),
    ("view_to_like_funnel", runs.view_to_like_funnel, visits.VIEW_TO_LIKE_FUNNEL_SQL, False),
    ("message_source_attribution", runs.message_source_attribution, visits.MESSAGE_SOURCE_ATTRIBUTION_SQL, False),
    ("segment_summary", runs.segment_summary, segments.SEGMENT_SUMMARY_SQL.format(**DAY), False),
    ("user_feed_activity", runs.user_feed_activity, segments.USER_FEED_ACTIVITY_SQL.format(**DAY), False),
    ("user_message_activity", runs.user_message_activity, segments.USER_MESSAGE_ACTIVITY_SQL.format(**DAY), False),
    ("user_inbound_messages", runs.user_inbound_messages, segments.USER_INBOUND_MESSAGES_SQL.format(**DAY), False),
    ("user_daily_activity", runs.user_daily_activity, segments.USER_DAILY_ACTIVITY_SQL.format(**DAY), False),
    ("slice_by_os", runs.slice_by_os, segments.SLICE_BY_OS_SQL.format(**DAY), False),
    ("slice_by_gender", runs.slice_by_gender, segments.SLICE_BY_GENDER_SQL.format(**DAY), False),
    ("slice_by_age", runs.slice_by_age, segments.SLICE_BY_AGE_SQL.format(**DAY), False),
    ("segment_summary_true_inbound", runs.segment_summary_true_inbound, segments.SEGMENT_SUMMARY_TRUE_INBOUND_SQL.format(**DAY), False),
    ("segment_history_dedupe", runs.segment_history_dedupe, segments.SEGMENT_HISTORY_DEDUPE_SQL, False),
    ("segment_summary_week", runs.segment_summary_week, segments.SEGMENT_SUMMARY_WEEK_SQL, False),
    ("segment_summary_audit", runs.segment_summary_audit, segments.SEGMENT_SUMMARY_AUDIT_SQL.format(**AUDIT), False),
    ("daily_segment_load", runs.daily_segment_load, segments.SEGMENT_SUMMARY_SQL.format(**DAY), False),
    ("segment_summary_append", runs.segment_summary_append, segments.SEGMENT_SUMMARY_SQL.format(**DAY), False),
    ("segment_backfill", runs.segment_backfill, segments.SEGMENT_SUMMARY_SQL.format(**SPAN), False),
    ("event_log_load", runs.event_log_load, event_log_load.EVENT_LOG_LOAD_SQL, False),
    ("stream_daily_active_users", runs.stream_daily_active_users, audience.DAILY_ACTIVE_USERS_SQL, False),
    ("stream_daily_likes_views", runs.stream_daily_likes_views, audience.DAILY_LIKES_VIEWS_SQL, False),
    ("stream_post_engagement", runs.stream_post_engagement, audience.POST_RANKING_SQL, False),
    ("stream_segment_summary", runs.stream_segment_summary, segments.SEGMENT_SUMMARY_SQL.format(**SPAN), False),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, con, name, job, sql, ordered):
    assert compare(job(spark, sf001), con, sql, ordered=ordered) is None


@pytest.mark.parametrize(
    "name,job,sql,ordered",
    [c for c in CASES if not c[0].startswith(("stream_", "segment_backfill", "event_log"))],
    ids=[c[0] for c in CASES if not c[0].startswith(("stream_", "segment_backfill", "event_log"))],
)
def test_matches_reference_sql_on_odd_rows(spark, data_root, name, job, sql, ordered):
    root = os.path.join(data_root, "odd")
    assert compare(job(spark, root), duck(root), sql, ordered=ordered) is None
