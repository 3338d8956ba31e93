"""Declared schemas of the input logs, the page store and the segment summary."""

from pyspark.sql import types as T

FEED_ACTIONS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("os", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

MESSAGE_ACTIONS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("receiver_id", T.LongType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("os", T.StringType()),
    ]
)

FETCHED_PAGES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

PAGE_STORE = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
    ]
)

GAME_BOXSCORES = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("html", T.StringType())])

MEASURES = [
    "likes",
    "views",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
]

SEGMENT_SUMMARY = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("dimension_value", T.StringType()),
    ]
    + [T.StructField(m, T.LongType()) for m in MEASURES]
)

SEGMENT_COLUMNS = [f.name for f in SEGMENT_SUMMARY.fields]

TABLE_SCHEMAS = {
    "feed_actions": FEED_ACTIONS,
    "message_actions": MESSAGE_ACTIONS,
    "fetched_pages": FETCHED_PAGES,
    "page_store": PAGE_STORE,
    "game_boxscores": GAME_BOXSCORES,
    "segment_summary_history": SEGMENT_SUMMARY,
}
