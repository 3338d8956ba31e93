"""Ready-to-run jobs over a data folder holding the input tables as
`<root>/<table>.parquet`: each function takes (spark, root) and returns the
job's result as a DataFrame.

Parameters default to values derived from the data, so a job can run
without configuration against the latest data:

* as_of (the report date): the day after the latest day in feed_actions, so
  "yesterday" is the latest day with events;
* cohort_date: four weeks before as_of;
* audited days: the span of the stored segment summary history;
* backfilled days: the span of days in either log.

Jobs that write take their target folder from the session's shared
checkpoint folder (see `feedlens.plans.workspace`) unless one is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.dates import as_date
from feedlens.operators import (
    audience, churn, crawl, lifecycle, page_rank, report, rolling, segments, team_games, team_ratings, visits,
)
from feedlens.plans import event_log_load as log_load
from feedlens.plans import crawl_jobs, report_jobs, segment_jobs
from feedlens.plans.workspace import scratch_folder, written
from feedlens.sources import tables
from feedlens.streaming import jobs as streams
from feedlens.streaming import lapses

COHORT_AGE_DAYS = 28


def event_day(log: DataFrame) -> Column:
    """The day of a log's rows. A log stored in folders by `event_date` has it in
    their names, so that no column has to be read."""
    return F.col("event_date").cast("date") if "event_date" in log.columns else F.to_date("time")


def default_as_of(spark: SparkSession, root: str) -> dt.date:
    """The day after the latest day with a feed event."""
    feed = tables.feed_actions(spark, root)
    latest = feed.agg(F.max(event_day(feed))).first()[0]
    if latest is None:
        return dt.date.today()
    return latest + dt.timedelta(days=1)


def default_cohort_date(as_of) -> dt.date:
    return as_date(as_of) - dt.timedelta(days=COHORT_AGE_DAYS)


def _as_of(spark, root, as_of):
    return as_date(as_of) if as_of is not None else default_as_of(spark, root)


def _table_name(prefix: str) -> str:
    import uuid

    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def _feed(spark, root):
    return tables.feed_actions(spark, root)


def _msgs(spark, root):
    return tables.message_actions(spark, root)


# Audience and engagement


def enrich_events(spark: SparkSession, root: str) -> DataFrame:
    return audience.enrich_events(_feed(spark, root))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return audience.daily_active_users(_feed(spark, root))


def weekly_active_users(spark: SparkSession, root: str) -> DataFrame:
    return audience.weekly_active_users(_feed(spark, root))


def monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    return audience.monthly_active_users(_feed(spark, root))


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return audience.approx_daily_active_users(_feed(spark, root))


def daily_likes_views(spark: SparkSession, root: str) -> DataFrame:
    return audience.daily_likes_views(_feed(spark, root))


def post_ranking(spark: SparkSession, root: str) -> DataFrame:
    return audience.post_ranking(_feed(spark, root))


def top_posts(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return audience.top_posts(_feed(spark, root), k)


def feed_preview(spark: SparkSession, root: str, n: int = 270000) -> DataFrame:
    return audience.feed_preview(_feed(spark, root), n)


def dau_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    return audience.dau_by_age_group(_feed(spark, root))


def monthly_users_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    return audience.monthly_users_by_age_group(_feed(spark, root))


def dau_by_source(spark: SparkSession, root: str) -> DataFrame:
    return audience.dau_by_source(_feed(spark, root))


def daily_ctr_by_os(spark: SparkSession, root: str) -> DataFrame:
    return audience.daily_ctr_by_os(_feed(spark, root))


def weekly_kpis(spark: SparkSession, root: str) -> DataFrame:
    return audience.weekly_kpis(_feed(spark, root))


def top_posts_per_day(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return audience.top_posts_per_day(_feed(spark, root), k)


def user_lifetime_summary(spark: SparkSession, root: str) -> DataFrame:
    return audience.user_lifetime_summary(_feed(spark, root))


def daily_message_activity(spark: SparkSession, root: str) -> DataFrame:
    return audience.daily_message_activity(_msgs(spark, root))


# Lifecycle and retention


def churned_users(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return lifecycle.churned_users(_feed(spark, root), _as_of(spark, root, as_of))


def new_and_retained_users(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return lifecycle.new_and_retained_users(_feed(spark, root), _as_of(spark, root, as_of))


def weekly_user_flow(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return lifecycle.weekly_user_flow(_feed(spark, root), _as_of(spark, root, as_of))


def approx_weekly_user_flow(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return lifecycle.approx_weekly_user_flow(_feed(spark, root), _as_of(spark, root, as_of))


def user_flow_matrix(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return lifecycle.user_flow_matrix(weekly_user_flow(spark, root, as_of))


def _cohort(spark, root, cohort_date):
    if cohort_date is not None:
        return as_date(cohort_date)
    return default_cohort_date(default_as_of(spark, root))


def cohort_users(spark: SparkSession, root: str, cohort_date=None) -> DataFrame:
    return lifecycle.cohort_users(_feed(spark, root), _cohort(spark, root, cohort_date))


def cohort_activity(spark: SparkSession, root: str, cohort_date=None) -> DataFrame:
    return lifecycle.cohort_activity(_feed(spark, root), _cohort(spark, root, cohort_date))


def source_retention(spark: SparkSession, root: str, cohort_date=None) -> DataFrame:
    return lifecycle.source_retention(_feed(spark, root), _cohort(spark, root, cohort_date))


def retention_all_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.retention_all_cohorts(_feed(spark, root))


def cohort_size_by_day(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.cohort_size_by_day(_feed(spark, root))


# KPI report


def kpi_window(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return report.kpi_window(_feed(spark, root), _as_of(spark, root, as_of))


def kpi_latest(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return report.kpi_latest(kpi_window(spark, root, as_of))


def kpi_digest(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return report.kpi_digest(kpi_latest(spark, root, as_of))


def kpi_series(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return report.kpi_series(kpi_window(spark, root, as_of))


def daily_kpi_report(spark: SparkSession, root: str, as_of=None, outbox: str | None = None) -> DataFrame:
    outbox = outbox or scratch_folder(spark, "kpi_outbox")
    return report_jobs.daily_kpi_report(spark, _feed(spark, root), _as_of(spark, root, as_of), outbox)


def dashboard_refresh(spark: SparkSession, root: str, as_of=None, target: str | None = None) -> DataFrame:
    as_of = _as_of(spark, root, as_of)
    target = target or scratch_folder(spark, "dashboard")
    return report_jobs.dashboard_refresh(spark, _feed(spark, root), target, as_of, default_cohort_date(as_of))


# Daily segment ETL


def user_feed_activity(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return segments.user_feed_activity(_feed(spark, root), _as_of(spark, root, as_of))


def user_message_activity(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return segments.user_message_activity(_msgs(spark, root), _as_of(spark, root, as_of))


def user_inbound_messages(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return segments.user_inbound_messages(_msgs(spark, root), _as_of(spark, root, as_of))


def user_daily_activity(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return segments.user_daily_activity(_feed(spark, root), _msgs(spark, root), _as_of(spark, root, as_of))


def slice_by_os(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return segments.slice_by_os(user_daily_activity(spark, root, as_of))


def slice_by_gender(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return segments.slice_by_gender(user_daily_activity(spark, root, as_of))


def slice_by_age(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return segments.slice_by_age(user_daily_activity(spark, root, as_of))


def segment_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return segments.segment_summary(_feed(spark, root), _msgs(spark, root), _as_of(spark, root, as_of))


def segment_summary_true_inbound(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return segments.segment_summary_true_inbound(
        _feed(spark, root), _msgs(spark, root), _as_of(spark, root, as_of)
    )


def segment_history_dedupe(spark: SparkSession, root: str) -> DataFrame:
    return segments.segment_history_dedupe(tables.segment_summary_history(spark, root))


def segment_summary_week(spark: SparkSession, root: str) -> DataFrame:
    return segments.segment_summary_week(tables.segment_summary_history(spark, root))


def history_span(spark: SparkSession, root: str) -> tuple[dt.date, dt.date]:
    row = tables.segment_summary_history(spark, root).agg(F.min("event_date"), F.max("event_date")).first()
    return row[0], row[1]


def log_span(spark: SparkSession, root: str) -> tuple[dt.date, dt.date]:
    feed, sent = _feed(spark, root), _msgs(spark, root)
    days = feed.select(event_day(feed).alias("d")).unionByName(sent.select(event_day(sent).alias("d")))
    row = days.agg(F.min("d"), F.max("d")).first()
    return row[0], row[1]


def segment_summary_audit(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    if first is None or last is None:
        lo, hi = history_span(spark, root)
        first, last = first or lo, last or hi
    return segments.segment_summary_audit(
        tables.segment_summary_history(spark, root), _feed(spark, root), _msgs(spark, root), first, last
    )


def _summary_target(spark: SparkSession, table: str | None, location: str | None) -> tuple[str, str | None]:
    """The table to load and its folder; a scratch table where neither is given."""
    if table is None and location is None:
        location = scratch_folder(spark, "segment_summary")
    return table or _table_name("segment_summary"), location


def daily_segment_load(
    spark: SparkSession, root: str, as_of=None, table: str | None = None, location: str | None = None
) -> DataFrame:
    table, location = _summary_target(spark, table, location)
    return segment_jobs.daily_segment_load(
        spark, _feed(spark, root), _msgs(spark, root), _as_of(spark, root, as_of), table, location
    )


def segment_summary_append(
    spark: SparkSession, root: str, as_of=None, table: str | None = None, location: str | None = None
) -> DataFrame:
    table, location = _summary_target(spark, table, location)
    return segment_jobs.segment_summary_append(
        spark, _feed(spark, root), _msgs(spark, root), _as_of(spark, root, as_of), table, location
    )


def segment_backfill(
    spark: SparkSession, root: str, first=None, last=None, table: str | None = None, progress: str | None = None,
    location: str | None = None,
) -> DataFrame:
    if first is None or last is None:
        lo, hi = log_span(spark, root)
        first, last = first or lo, last or hi
    table, location = _summary_target(spark, table, location)
    progress = progress or scratch_folder(spark, "segment_backfill_progress")
    return segment_jobs.segment_backfill(
        spark, _feed(spark, root), _msgs(spark, root), first, last, table, progress, location
    )


def event_log_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    target = target or scratch_folder(spark, "event_logs")
    return log_load.event_log_load(spark, _feed(spark, root), _msgs(spark, root), target)


# Crawl


def _fetched(spark, root):
    return tables.fetched_pages(spark, root)


def _store(spark, root):
    return tables.page_store(spark, root)


def season_seed_urls(spark: SparkSession, root: str) -> DataFrame:
    return crawl.season_seed_urls(_fetched(spark, root))


def fetch_resolution(spark: SparkSession, root: str) -> DataFrame:
    return crawl.fetch_resolution(_fetched(spark, root))


def extract_links(spark: SparkSession, root: str) -> DataFrame:
    return crawl.extract_links(_fetched(spark, root))


def extract_scoped_links(spark: SparkSession, root: str) -> DataFrame:
    return crawl.extract_scoped_links(_fetched(spark, root))


def schedule_links(spark: SparkSession, root: str) -> DataFrame:
    return crawl.schedule_links(_fetched(spark, root))


def select_standings_pages(spark: SparkSession, root: str) -> DataFrame:
    return crawl.select_standings_pages(_store(spark, root))


def boxscore_links(spark: SparkSession, root: str) -> DataFrame:
    return crawl.boxscore_links(_store(spark, root))


def crawl_frontier(spark: SparkSession, root: str) -> DataFrame:
    return crawl.crawl_frontier(_fetched(spark, root), _store(spark, root))


def crawl_retry_list(spark: SparkSession, root: str) -> DataFrame:
    return crawl.crawl_retry_list(_fetched(spark, root), _store(spark, root))


def crawl_progress(spark: SparkSession, root: str) -> DataFrame:
    return crawl.crawl_progress(_store(spark, root))


# Streaming


def table_glob(root: str, name: str) -> str:
    """A glob matching exactly one table's Parquet file or folder, usable as a
    streaming file source path (which must be a folder or a glob)."""
    return f"{root}/{name[:-1]}[{name[-1]}].parquet"


def _await(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def stream_daily_active_users(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    output = output or scratch_folder(spark, "stream_dau")
    _await(streams.stream_daily_active_users(spark, table_glob(root, "feed_actions"), output, f"{output}/_checkpoint"))
    return streams.daily_active_users_view(spark, output)


def stream_daily_likes_views(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    output = output or scratch_folder(spark, "stream_likes_views")
    _await(streams.stream_daily_likes_views(spark, table_glob(root, "feed_actions"), output, f"{output}/_checkpoint"))
    return streams.daily_likes_views_view(spark, output)


def stream_post_engagement(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    output = output or scratch_folder(spark, "stream_posts")
    _await(streams.stream_post_engagement(spark, table_glob(root, "feed_actions"), output, f"{output}/_checkpoint"))
    return streams.post_engagement_view(spark, output)


def stream_segment_summary(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    output = output or scratch_folder(spark, "stream_segments")
    table = _table_name("stream_segment_summary")
    _await(
        streams.stream_segment_summary(
            spark,
            table_glob(root, "feed_actions"),
            table_glob(root, "message_actions"),
            f"{output}/landing",
            table,
            f"{output}/_checkpoint",
            location=f"{output}/summary",
        )
    )
    return streams.segment_summary_view(spark, table)


# The default parameters above as DuckDB expressions over views named after
# the input tables, for the reference SQL of each job.
AS_OF_SQL = "(SELECT CAST(max(time) AS DATE) + 1 FROM feed_actions)"
YESTERDAY_SQL = f"({AS_OF_SQL} - 1)"
NEXT_MONDAY_SQL = f"(CAST(date_trunc('week', {AS_OF_SQL}) AS DATE) + 7)"
COHORT_DATE_SQL = f"({AS_OF_SQL} - {COHORT_AGE_DAYS})"
WINDOW_FIRST_SQL = f"({AS_OF_SQL} - 7)"
HISTORY_FIRST_SQL = "(SELECT min(event_date) FROM segment_summary_history)"
HISTORY_LAST_SQL = "(SELECT max(event_date) FROM segment_summary_history)"
LOG_FIRST_SQL = (
    "(SELECT min(d) FROM (SELECT CAST(time AS DATE) AS d FROM feed_actions"
    " UNION ALL SELECT CAST(time AS DATE) FROM message_actions))"
)
LOG_LAST_SQL = (
    "(SELECT max(d) FROM (SELECT CAST(time AS DATE) AS d FROM feed_actions"
    " UNION ALL SELECT CAST(time AS DATE) FROM message_actions))"
)


def boxscore_win_model(spark: SparkSession, root: str, cutoff=None) -> DataFrame:
    from feedlens.operators import boxscores

    return boxscores.boxscore_win_model(tables.page_store(spark, root), cutoff)


def daily_app_audience(spark: SparkSession, root: str) -> DataFrame:
    return audience.daily_app_audience(_feed(spark, root), _msgs(spark, root))


def boxscore_team_games(spark: SparkSession, root: str) -> DataFrame:
    return team_games.boxscore_team_games(tables.game_boxscores(spark, root))


def rolling_team_predictors(spark: SparkSession, root: str) -> DataFrame:
    return team_games.rolling_team_predictors(boxscore_team_games(spark, root))


def predictor_selection(spark: SparkSession, root: str, cutoff=team_games.SELECTION_CUTOFF) -> DataFrame:
    return team_games.predictor_selection(boxscore_team_games(spark, root), cutoff)


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    return visits.user_sessions(_feed(spark, root), _msgs(spark, root))


def view_to_like_funnel(spark: SparkSession, root: str) -> DataFrame:
    return visits.view_to_like_funnel(_feed(spark, root))


def message_source_attribution(spark: SparkSession, root: str) -> DataFrame:
    return visits.message_source_attribution(_msgs(spark, root), _feed(spark, root))


def kpi_alerts(spark: SparkSession, root: str) -> DataFrame:
    return report.kpi_alerts(_feed(spark, root))


def page_store_repair(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    target = target or scratch_folder(spark, "repaired_store")
    return crawl_jobs.repair_page_store(spark, _store(spark, root), _fetched(spark, root), target)


def stream_lapsed_users(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    output = output or scratch_folder(spark, "stream_lapses")
    _await(lapses.stream_lapsed_users(spark, table_glob(root, "feed_actions"), output, f"{output}/_checkpoint"))
    return lapses.lapsed_users(spark, output)


def team_season_ratings(spark: SparkSession, root: str) -> DataFrame:
    return team_ratings.team_season_ratings(boxscore_team_games(spark, root))


def churn_forecast(spark: SparkSession, root: str, week=dt.date(2024, 5, 13)) -> DataFrame:
    return churn.churn_forecast(_feed(spark, root), week)


def rolling_active_users(spark: SparkSession, root: str) -> DataFrame:
    return rolling.rolling_active_users(written(rolling.daily_user_sketches(_feed(spark, root)), "user-sketches"))


def page_importance(spark: SparkSession, root: str) -> DataFrame:
    return page_rank.page_importance(_fetched(spark, root))
