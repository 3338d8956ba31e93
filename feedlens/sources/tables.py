"""Scans of the raw logs and stores with declared schemas.

Reading with a declared schema avoids schema inference on large folders and
keeps the column types stable whatever the files say.  Filters and column
selections placed on the returned frames reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedlens.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of a named table under a data folder (`<root>/<name>.parquet`)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read every column of a named table, typed by its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def feed_actions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_actions")


def message_actions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "message_actions")


def fetched_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fetched_pages")


def page_store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "page_store")


def game_boxscores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "game_boxscores")


def segment_summary_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "segment_summary_history")


def loaded_log(spark: SparkSession, target: str, log: str) -> DataFrame:
    """Usable rows of a log written by the event log load (`log` is 'feed' or
    'messages'), with their `event_date` partition column.

    Jobs given these frames filter days on `event_date` as well as on
    `time`, so Spark reads only the day folders a job needs.
    """
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    base = TABLE_SCHEMAS["feed_actions" if log == "feed" else "message_actions"]
    schema = T.StructType(
        base.fields + [T.StructField("status", T.StringType()), T.StructField("event_date", T.DateType())]
    )
    return (
        spark.read.schema(schema)
        .parquet(os.path.join(target, log))
        .where(F.col("status") == "usable")
        .drop("status")
    )
