"""The date-partitioned segment summary table: creation, append by column
name, and replacement of whole days.

Rows always land by column name: frames are re-ordered to the table's own
column order (where Spark stores the partition column last) before an
insert, so a frame whose columns come in another order cannot swap values.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.plans.workspace import path_exists
from feedlens.schemas import MEASURES, SEGMENT_COLUMNS

WRITERS = 16
SUMMARY_DDL = (
    "event_date DATE, dimension STRING, dimension_value STRING, "
    + ", ".join(f"{m} BIGINT" for m in MEASURES)
)


def create_summary_table(spark: SparkSession, table: str, location: str | None = None) -> None:
    """Create the summary table if absent, stored as Parquet partitioned by event_date.

    A table created over a location that earlier sessions loaded has their days.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({SUMMARY_DDL}) USING parquet "
        f"PARTITIONED BY (event_date){where}"
    )
    if location and path_exists(spark, location):
        spark.sql(f"MSCK REPAIR TABLE {table}")


def _by_name(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Columns in the table's order.  A day's summary is small (one row per
    segment) and comes out of an aggregate whose partitions adaptive
    execution coalesces, so it is written as few files without a rebalance."""
    return df.select(*[F.col(c) for c in spark.table(table).columns])


def append_summary(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Append rows, matching columns by name.  Nothing is removed, so running
    the same load twice stores its rows twice."""
    _by_name(spark, df, table).write.insertInto(table)


def _location(spark: SparkSession, table: str) -> str:
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {table}")
    return described.where("col_name = 'Location'").first()["data_type"].rstrip("/")


def replace_days(spark: SparkSession, df: DataFrame, table: str, days: Iterable[dt.date]) -> None:
    """Replace each of `days` by the rows of `df` for it; a day without rows
    becomes empty. Other days are not touched, and a rerun changes nothing.

    All rows are written beside the table by one job, which then puts each day's
    folder into place by itself: a reader never waits for a day to be computed, and
    loads of other days can run at the same time. `df` should be materialised (a
    checkpoint or a written table), as it is read twice.
    """
    days = sorted(set(days))
    location = _location(spark, table)
    rows = _by_name(spark, df.where(F.col("event_date").isin(days)), table)
    loaded = {r[0] for r in rows.select("event_date").distinct().collect()}
    cleared = [d for d in days if d not in loaded and path_exists(spark, f"{location}/event_date={d.isoformat()}")]
    for d in cleared:
        rows.drop("event_date").limit(0).write.mode("overwrite").parquet(f"{location}/event_date={d.isoformat()}")
    if loaded:
        # A day has one row per segment: a single small file, written by one of a few tasks.
        (
            rows.repartition(min(len(loaded), WRITERS), "event_date").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(location)
        )
        parts = " ".join(f"PARTITION (event_date = DATE'{d.isoformat()}')" for d in sorted(loaded))
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {parts}")
    spark.catalog.refreshTable(table)


def read_summary(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select(*SEGMENT_COLUMNS)
