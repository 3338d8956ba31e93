"""Loads into the segment summary table and the event log load: reruns,
retries, restarts and column order."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from feedlens.operators import segments
from feedlens.plans import event_log_load, segment_jobs
from feedlens.schemas import SEGMENT_COLUMNS
from feedlens.sources import tables
from feedlens.sources.summary_table import append_summary, create_summary_table, read_summary

D = dt.date
AS_OF = D(2024, 4, 17)


def rows(df):
    return sorted(tuple(r) for r in df.select(*SEGMENT_COLUMNS).collect())


def new_table(spark, scratch):
    name = f"summary_{uuid.uuid4().hex[:8]}"
    create_summary_table(spark, name, f"{scratch}/{name}")
    return name


def logs(spark, root):
    return tables.feed_actions(spark, root), tables.message_actions(spark, root)


def test_daily_load_replaces_the_day_and_is_idempotent(spark, sf001, scratch):
    fa, ma = logs(spark, sf001)
    table = new_table(spark, scratch)
    other = segments.segment_summary(fa, ma, D(2024, 4, 10))
    append_summary(spark, other, table)
    # Stale rows for the loaded day, stored twice, as a retried load leaves them.
    stale = segments.segment_summary(fa, ma, AS_OF).withColumn("likes", F.lit(999).cast("bigint"))
    append_summary(spark, stale, table)
    append_summary(spark, stale, table)
    expected = rows(segments.segment_summary(fa, ma, AS_OF))
    first = rows(segment_jobs.daily_segment_load(spark, fa, ma, AS_OF, table))
    assert first == expected
    before = rows(read_summary(spark, table))
    segment_jobs.daily_segment_load(spark, fa, ma, AS_OF, table)
    assert rows(read_summary(spark, table)) == before
    kept = read_summary(spark, table).where(F.col("event_date") == D(2024, 4, 9))
    assert rows(kept) == rows(other)


def test_daily_load_clears_a_day_without_activity(spark, sf001, scratch):
    fa, ma = logs(spark, sf001)
    table = new_table(spark, scratch)
    old = segments.segment_summary(fa, ma, AS_OF).withColumn("event_date", F.lit(D(2030, 1, 1)))
    append_summary(spark, old, table)
    out = segment_jobs.daily_segment_load(spark, fa, ma, D(2030, 1, 2), table)
    assert out.count() == 0
    assert read_summary(spark, table).count() == 0


def test_append_duplicates_on_rerun_and_matches_by_name(spark, sf001, scratch):
    fa, ma = logs(spark, sf001)
    table = new_table(spark, scratch)
    expected = rows(segments.segment_summary(fa, ma, AS_OF))
    assert rows(segment_jobs.segment_summary_append(spark, fa, ma, AS_OF, table)) == expected
    twice = rows(segment_jobs.segment_summary_append(spark, fa, ma, AS_OF, table))
    assert twice == sorted(expected + expected)
    reordered = segments.segment_summary(fa, ma, D(2024, 4, 18)).select(*reversed(SEGMENT_COLUMNS))
    append_summary(spark, reordered, table)
    got = read_summary(spark, table).where(F.col("event_date") == D(2024, 4, 17))
    assert rows(got) == rows(segments.segment_summary(fa, ma, D(2024, 4, 18)))


def test_history_upsert_replaces_one_day_in_any_order(spark, sf001, scratch):
    fa, ma = logs(spark, sf001)
    history = tables.segment_summary_history(spark, sf001)

    def merged(as_ofs):
        table = new_table(spark, scratch)
        append_summary(spark, history, table)
        for a in as_ofs:
            out = segment_jobs.segment_history_upsert(spark, fa, ma, a, table)
        return rows(out)

    a1, a2 = D(2024, 3, 6), D(2024, 3, 7)
    one = merged([a1, a2])
    assert one == merged([a2, a1])
    assert one == merged([a1, a2, a2])
    d = D(2024, 3, 5)
    expected = sorted(
        [r for r in rows(history) if r[0] not in (d, D(2024, 3, 6))]
        + rows(segments.segment_summary(fa, ma, a1))
        + rows(segments.segment_summary(fa, ma, a2))
    )
    assert one == expected


def test_backfill_resumes_without_duplicates(spark, sf001, scratch):
    fa, ma = logs(spark, sf001)
    first, last = D(2024, 3, 30), D(2024, 4, 8)
    expected = rows(segments.segment_summary_range(fa, ma, first, last))
    table = new_table(spark, scratch)
    progress = f"{scratch}/progress"
    # A stopped run: only the first days finished and were recorded.
    segment_jobs.segment_backfill(spark, fa, ma, first, D(2024, 4, 2), table, progress, days_per_job=2)
    # A run that died after writing a chunk but before recording it.
    partial = segments.segment_summary_range(fa, ma, D(2024, 4, 3), D(2024, 4, 3))
    append_summary(spark, partial, table)
    done = segment_jobs.completed_days(spark, progress)
    assert done == {first + dt.timedelta(days=i) for i in range(4)}
    out = segment_jobs.segment_backfill(spark, fa, ma, first, last, table, progress, days_per_job=3)
    assert rows(out) == expected
    again = segment_jobs.segment_backfill(spark, fa, ma, first, last, table, progress, days_per_job=3)
    assert rows(again) == expected


def test_event_log_load_counts_and_rerun(spark, data_root, scratch):
    import os

    root = os.path.join(data_root, "odd")
    fa, ma = logs(spark, root)
    target = f"{scratch}/logs"
    counts = event_log_load.event_log_load(spark, fa, ma, target)
    got = {(r.log, r.event_date): (r.rows_written, r.rows_quarantined) for r in counts.collect()}
    total_feed = sum(w + q for (log, _), (w, q) in got.items() if log == "feed")
    total_msgs = sum(w + q for (log, _), (w, q) in got.items() if log == "messages")
    assert total_feed == fa.count() and total_msgs == ma.count()
    bad = fa.where(~F.coalesce(F.col("action").isin("view", "like"), F.lit(False))).count()
    assert sum(q for (log, _), (w, q) in got.items() if log == "feed") == bad
    event_log_load.event_log_load(spark, fa, ma, target)
    again = {(r.log, r.event_date): (r.rows_written, r.rows_quarantined) for r in event_log_load.load_counts(spark, "feed", f"{target}/feed").collect()}
    assert again == {k: v for k, v in got.items() if k[0] == "feed"}
    usable = spark.read.parquet(f"{target}/feed").where(F.col("status") == "usable").drop("status", "event_date")
    assert sorted(map(tuple, usable.collect()), key=str) == sorted(
        map(tuple, fa.where(F.col("action").isin("view", "like")).collect()), key=str
    )


def test_jobs_prune_day_folders_of_loaded_logs(spark, sf001, scratch):
    fa, ma = logs(spark, sf001)
    target = f"{scratch}/logs"
    event_log_load.event_log_load(spark, fa, ma, target)
    lf, lm = tables.loaded_log(spark, target, "feed"), tables.loaded_log(spark, target, "messages")
    fresh = segments.segment_summary(lf, lm, AS_OF)
    assert rows(fresh) == rows(segments.segment_summary(fa, ma, AS_OF))
    import re

    key = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(key)
    spark.conf.set(key, "100000")
    try:
        plan = fresh._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    filters = re.findall(r"PartitionFilters: \[[^\]]*\]", plan)
    assert filters
    for f in filters:
        assert "= usable" in f
        assert re.search(r"event_date#\d+ >= 2024-04-16", f) and re.search(r"event_date#\d+ <= 2024-04-16", f)


def test_a_table_created_again_over_its_folder_has_all_loaded_days(spark, sf001, scratch):
    fa, ma = logs(spark, sf001)
    first, last = D(2024, 4, 1), D(2024, 4, 3)
    table, folder, progress = f"summary_{uuid.uuid4().hex[:8]}", f"{scratch}/summary", f"{scratch}/progress"
    expected = rows(segments.segment_summary_range(fa, ma, first, last))
    assert rows(segment_jobs.segment_backfill(spark, fa, ma, first, last, table, progress, folder)) == expected
    # What a new session starts from: the files are there, its catalog has no such table.
    spark.sql(f"DROP TABLE {table}")
    assert rows(segment_jobs.segment_backfill(spark, fa, ma, first, last, table, progress, folder)) == expected
    spark.sql(f"DROP TABLE {table}")
    segment_jobs.daily_segment_load(spark, fa, ma, D(2024, 4, 5), table, folder)
    assert rows(read_summary(spark, table)) == sorted(expected + rows(segments.segment_summary(fa, ma, D(2024, 4, 5))))


def test_loads_at_the_same_time_keep_each_others_days(spark, sf001, scratch):
    from concurrent.futures import ThreadPoolExecutor

    fa, ma = logs(spark, sf001)
    table = new_table(spark, scratch)
    dates = [D(2024, 4, n) for n in range(10, 14)]
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda a: segment_jobs.daily_segment_load(spark, fa, ma, a, table), dates))
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == before
    assert rows(read_summary(spark, table)) == sorted(r for a in dates for r in rows(segments.segment_summary(fa, ma, a)))


def test_event_log_load_replaces_what_it_wrote(spark, sf001, scratch):
    fa, ma = logs(spark, sf001)
    fa, target = fa.where("time < '2024-03-08'"), f"{scratch}/logs"

    def load(feed, messages):
        found = event_log_load.event_log_load(spark, feed, messages, target).groupBy("log").agg(
            F.sum("rows_written"), F.sum("rows_quarantined")
        )
        return {r[0]: tuple(r)[1:] for r in found.collect()}

    broken = fa.withColumn("action", F.when(F.col("user_id") % 2 == 0, F.col("action")))
    assert load(broken, ma)["feed"][1] > 0
    usable = fa.where(event_log_load.usable_feed_row())
    n = usable.count()
    assert load(usable, ma)["feed"] == (n, 0)
    shorter = usable.where("time < '2024-03-06'")
    assert load(shorter, ma.limit(0)) == {"feed": (shorter.count(), 0)}


def test_dashboard_can_be_refreshed_again(spark, sf001, scratch):
    from feedlens.plans.report_jobs import dashboard_refresh

    fa, _ = logs(spark, sf001)
    target = f"{scratch}/dashboard"
    dashboard_refresh(spark, fa, target, AS_OF, D(2024, 3, 20))
    part = fa.where("time < '2024-03-10'")
    counts = dict(map(tuple, dashboard_refresh(spark, part, target, AS_OF, D(2024, 3, 6)).collect()))
    assert counts["dau"] == part.select(F.to_date("time")).distinct().count()
