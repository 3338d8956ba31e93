"""Visits, likes after views and message sources on hand-worked rows."""

import datetime as dt
import random
from statistics import median

from pyspark.sql import functions as F

from feedlens.operators import visits
from tests import helpers


def at(text):
    return dt.datetime.fromisoformat(text)


def test_a_visit_ends_after_exactly_half_an_hour(spark):
    feed = helpers.feed(spark, """user_id,post_id,action,time
1,5,view,2024-03-04T23:50:00
1,5,view,2024-03-04T23:50:00
1,5,like,2024-03-05T00:19:59.999999
1,,other,2024-03-05T00:49:59.999999
""")
    sent = helpers.messages(spark, """user_id,receiver_id,time
1,,2024-03-05T00:30:00
2,1,2024-03-05T00:31:00
""")
    found = {tuple(r) for r in visits.user_sessions(feed, sent).collect()}
    assert found == {
        (1, at("2024-03-04T23:50:00"), at("2024-03-05T00:49:59.999999"), 2, 1, 0),
        (2, at("2024-03-05T00:31:00"), at("2024-03-05T00:31:00"), 0, 0, 1),
    }
    alone = {tuple(r)[1:3] for r in visits.user_sessions(feed, sent.limit(0)).collect()}
    assert alone == {(at("2024-03-04T23:50:00"), at("2024-03-05T00:19:59.999999")), (at("2024-03-05T00:49:59.999999"),) * 2}


def test_medians_of_any_group(spark):
    rng = random.Random(4)
    rows = [(k, rng.choice([rng.random() * 5, 2.25, rng.random() * 1000])) for k in range(6) for _ in range(rng.randint(1, 60))]
    table = spark.createDataFrame(rows, "k int, v double").select("k", F.col("v").cast("decimal(20,6)").alias("v"))
    found = {r["k"]: r["median"] for r in visits.exact_medians(table, "k", "v").collect()}
    assert all(abs(found[k] - median(v for j, v in rows if j == k)) < 1e-5 for k in range(6))


def test_source_at_the_time_of_a_message(spark):
    feed = helpers.feed(spark, """user_id,action,time,source
1,view,2024-03-04T10:00:00,organic
1,view,2024-03-04T10:00:00,ads
1,view,2024-03-06T10:00:00,
1,view,2024-03-07T10:00:00, organic
""")
    times = {"2024-03-04T09:59:59": None, "2024-03-04T10:00:00": "ads", "2024-03-06T12:00:00": "ads", "2024-03-07T10:00:01": " organic", "2024-03-09T00:00:00": " organic"}
    sent = helpers.messages(spark, "user_id,receiver_id,time\n" + "".join(f"1,7,{t}\n1,7,{t}\n" for t in times) + "2,,2024-03-09T00:00:00\n")
    found = sorted((r["time"], r["source"] or "") for r in visits.message_source_attribution(sent, feed).where("user_id = 1").collect())
    assert found == sorted((at(t), s or "") for t, s in times.items() for _ in range(2))
    assert visits.message_source_attribution(sent, feed).where("user_id = 2 and source is null").count() == 1


def test_longer_logs_are_dealt_into_more_parts(spark):
    rows = [f"{user},2024-03-{day:02}T10:00:00" for user in range(40) for day in range(1, 29)]
    sent = helpers.messages(spark, "user_id,time\n" + "\n".join(rows))
    feed = helpers.feed(spark, "user_id,action,time,source\n0,view,2024-03-01T09:00:00,ads\n")
    at_once, visits.EVENTS_AT_ONCE = visits.EVENTS_AT_ONCE, 40
    try:
        found = visits.message_source_attribution(sent, feed)
        assert found.rdd.getNumPartitions() == (len(rows) + 1) // 40 + 1
        assert found.count() == len(rows) and found.where("source = 'ads'").count() == 28
    finally:
        visits.EVENTS_AT_ONCE = at_once
