"""Crawl steps that grow a page store.

The page store is a Parquet folder partitioned by `batch`: every run of a
step writes its new rows into a fresh `batch=<id>` folder, so an append never
rewrites earlier pages, the rows a run added can be read back by batch, and
a run that dies before its write commits leaves nothing behind (Spark's
commit protocol publishes the folder's files only at job commit).  Readers
see (kind, file_name, url, html) plus the batch name.

A step recomputes its frontier against the whole store every time, so a
rerun after a stop adds nothing that is already stored.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.operators.crawl import (
    BASE_URL,
    BOXSCORE_NEEDLES,
    DEFAULT_YEARS,
    FIRST_SEASON,
    LAST_SEASON,
    boxscore_crawl_step,
    page_store_repair,
    schedule_crawl_step,
)
from feedlens.schemas import PAGE_STORE

STORE_COLUMNS = [f.name for f in PAGE_STORE.fields]
BATCHED_STORE = T.StructType(PAGE_STORE.fields + [T.StructField("batch", T.StringType())])


def read_store(spark: SparkSession, store_root: str) -> DataFrame:
    """All stored pages, with the batch that stored them."""
    return spark.read.schema(BATCHED_STORE).parquet(store_root)


def new_batch_id(prefix: str = "run") -> str:
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def append_batch(spark: SparkSession, rows: DataFrame, store_root: str, batch: str) -> DataFrame:
    """Write rows as a new batch of the store and return them as stored."""
    path = f"{store_root}/batch={batch}"
    rows.select(*STORE_COLUMNS).write.mode("errorifexists").parquet(path)
    return spark.read.schema(PAGE_STORE).parquet(path)


def run_schedule_step(
    spark: SparkSession,
    fetched: DataFrame,
    store_root: str,
    base: str = BASE_URL,
    first: int = FIRST_SEASON,
    last: int = LAST_SEASON,
    batch: str | None = None,
) -> DataFrame:
    """Store each newly found, successfully fetched schedule page; return them."""
    rows = schedule_crawl_step(
        fetched, read_store(spark, store_root).select(*STORE_COLUMNS), base, first, last
    )
    return append_batch(spark, rows, store_root, batch or new_batch_id("schedule"))


def run_boxscore_step(
    spark: SparkSession,
    fetched: DataFrame,
    store_root: str,
    base: str = BASE_URL,
    years: Iterable[int] = DEFAULT_YEARS,
    needles: Iterable[str] = BOXSCORE_NEEDLES,
    batch: str | None = None,
) -> DataFrame:
    """Store each newly linked, successfully fetched box score; return them."""
    rows = boxscore_crawl_step(
        fetched, read_store(spark, store_root).select(*STORE_COLUMNS), base, years, needles
    )
    return append_batch(spark, rows, store_root, batch or new_batch_id("scores"))


def crawl_until_done(
    spark: SparkSession,
    fetched: DataFrame,
    store_root: str,
    base: str = BASE_URL,
    first: int = FIRST_SEASON,
    last: int = LAST_SEASON,
    years: Iterable[int] = DEFAULT_YEARS,
    needles: Iterable[str] = BOXSCORE_NEEDLES,
) -> DataFrame:
    """Alternate the schedule and box-score steps until a round stores nothing.

    A round reads the log's index pages and the pages that it stores; the log is
    never copied or shuffled as a whole.  Each round's rows are committed to the store before the next round reads it, so a restarted
    crawl resumes from what is stored.  The crawl ends by itself: every round
    but the last stores pages of a finite log.  Returns every row it added.
    """
    years = list(years)
    run = uuid.uuid4().hex[:12]
    for n in itertools.count():
        added = run_schedule_step(
            spark, fetched, store_root, base, first, last, f"crawl-{run}-{n:04d}-a"
        ).count()
        added += run_boxscore_step(
            spark, fetched, store_root, base, years, needles, f"crawl-{run}-{n:04d}-b"
        ).count()
        if added == 0:
            break
    return (
        read_store(spark, store_root)
        .where(F.col("batch").startswith(f"crawl-{run}-"))
        .select(*STORE_COLUMNS)
    )


def repair_page_store(spark: SparkSession, store: DataFrame, fetched: DataFrame, target: str) -> DataFrame:
    """Write the repaired store as the first batch of a new one, and return it as stored."""
    return append_batch(spark, page_store_repair(store, fetched), target, new_batch_id("repaired"))
