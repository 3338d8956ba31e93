"""Small in-memory inputs for tests."""

from __future__ import annotations

import datetime as dt

from feedlens.schemas import FEED_ACTIONS, FETCHED_PAGES, MESSAGE_ACTIONS, PAGE_STORE


def _value(text: str, kind: str):
    if text == "":
        return None
    if kind in ("bigint", "int"):
        return int(text)
    if kind == "timestamp_ntz":
        return dt.datetime.fromisoformat(text)
    return text


def frame(spark, schema, csv: str):
    """A DataFrame from CSV text (header line first); empty fields are NULL."""
    lines = [x for x in csv.strip().splitlines() if x.strip()]
    kinds = {f.name: f.dataType.simpleString() for f in schema.fields}
    header = lines[0].split(",")
    rows = []
    for line in lines[1:]:
        values = line.split(",")
        row = dict(zip(header, values))
        rows.append(tuple(_value(row.get(f.name, ""), kinds[f.name]) for f in schema.fields))
    return spark.createDataFrame(rows, schema)


def feed(spark, csv: str):
    return frame(spark, FEED_ACTIONS, csv)


def messages(spark, csv: str):
    return frame(spark, MESSAGE_ACTIONS, csv)


def fetched(spark, rows):
    """rows: (fetch_id, url, fetched_at ISO text, status, html)."""
    return spark.createDataFrame(
        [(i, u, dt.datetime.fromisoformat(t), s, h) for i, u, t, s, h in rows], FETCHED_PAGES
    )


def store(spark, rows):
    return spark.createDataFrame(rows, PAGE_STORE)
