"""Physical plans: filters reach the scan, only link extraction runs Python,
top-k and per-day ranking avoid full sorts of their input."""

import datetime as dt

from pyspark.sql import functions as F

from feedlens.operators import audience, crawl, lifecycle, report, segments
from feedlens.sources import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filters_are_pushed_to_the_scan(spark, sf001):
    fa, ma = tables.feed_actions(spark, sf001), tables.message_actions(spark, sf001)
    for df in (report.kpi_window(fa, dt.date(2024, 4, 17)), segments.segment_summary(fa, ma, dt.date(2024, 4, 17))):
        p = plan(df)
        assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time," in p
        assert "LessThan(time," in p


def test_scans_read_only_needed_columns(spark, sf001):
    p = plan(audience.daily_active_users(tables.feed_actions(spark, sf001)))
    assert "ReadSchema: struct<user_id:bigint,time:timestamp_ntz>" in p


def test_only_link_extraction_uses_python(spark, sf001):
    fa, ma = tables.feed_actions(spark, sf001), tables.message_actions(spark, sf001)
    as_of = dt.date(2024, 4, 17)
    for df in (
        audience.post_ranking(fa),
        lifecycle.weekly_user_flow(fa, as_of),
        lifecycle.retention_all_cohorts(fa),
        segments.segment_summary(fa, ma, as_of),
        report.kpi_report(report.kpi_window(fa, as_of)),
    ):
        p = plan(df)
        assert "Python" not in p and "ArrowEval" not in p
    assert "MapInPandas" in plan(crawl.extract_links(tables.fetched_pages(spark, sf001)))


def test_top_k_is_not_a_full_sort(spark, sf001):
    fa = tables.feed_actions(spark, sf001)
    assert "TakeOrderedAndProject" in plan(audience.top_posts(fa, 5))
    assert "WindowGroupLimit" in plan(audience.top_posts_per_day(fa, 5))


def test_segment_slices_share_one_aggregate(spark, sf001):
    fa, ma = tables.feed_actions(spark, sf001), tables.message_actions(spark, sf001)
    p = plan(segments.segment_summary(fa, ma, dt.date(2024, 4, 17)))
    assert p.count("Expand") >= 1


def test_no_cross_or_nested_loop_joins(spark, sf001):
    from feedlens import runs

    jobs = [
        runs.retention_all_cohorts, runs.cohort_activity, runs.segment_summary, runs.segment_summary_audit,
        runs.segment_summary_true_inbound, runs.crawl_frontier, runs.crawl_retry_list, runs.season_seed_urls,
        runs.user_lifetime_summary, runs.user_daily_activity,
    ]
    for job in jobs:
        p = plan(job(spark, sf001))
        assert "CartesianProduct" not in p and "NestedLoopJoin" not in p, job.__name__


def test_page_text_is_shuffled_for_wanted_pages_only(spark, sf001):
    store, log = tables.page_store(spark, sf001), tables.fetched_pages(spark, sf001)
    links = plan(crawl.boxscore_links(store))
    assert "Exchange" in links and "Exchange" not in links[links.index("MapInPandas"):]
    for step in (crawl.schedule_crawl_step(log, store), crawl.boxscore_crawl_step(log, store)):
        # Pages meet the list of wanted urls right after their scan.
        after, pages = plan(step).split("LeftSemi, BuildRight")
        assert "FileScan parquet [fetch_id" in pages and "FileScan parquet [fetch_id" not in after


def test_default_dates_come_from_day_folders(spark, sf001, scratch):
    from feedlens import runs

    tables.feed_actions(spark, sf001).withColumn("event_date", F.to_date("time")).repartition("event_date").write.partitionBy(
        "event_date"
    ).parquet(f"{scratch}/feed_actions.parquet")
    feed = tables.feed_actions(spark, scratch)
    assert "ReadSchema: struct<>" in plan(feed.agg(F.max(runs.event_day(feed))))
    assert runs.default_as_of(spark, scratch) == runs.default_as_of(spark, sf001)
    assert "PartitionFilters: [isnotnull(event_date" in plan(runs.kpi_window(spark, scratch))
