"""Scans of a folder of saved page files: `<root>/<kind>/<file_name>`, or with
subfolders between these, which keep large folders quick to list.

`html_file_scan` reads each non-empty file whole (one row per file, line
breaks kept), skipping names that start with '.' or '_' as Spark's file
sources do.  `page_file_listing` reports names and sizes from the file
system's metadata without reading any content.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.plans.workspace import written

FILES_AT_ONCE = 10_000
LISTING_TASKS = 1_000


def _folder(spark: SparkSession, root: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)


def html_file_scan(spark: SparkSession, root: str) -> DataFrame:
    """(kind, file_name, html) for every non-empty file below the kind folders of `root`."""
    df = spark.read.option("recursiveFileLookup", True).text(f"{root}/*", wholetext=True)
    # File paths come URI-encoded ('%20', '%3F', '%25'); '+' is literal, so it
    # is protected before percent-decoding.
    path = F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), "\\+", "%2B"))
    parts = F.split(F.regexp_replace(path, "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", ""), "/")
    depth = _folder(spark, root).toUri().getPath().rstrip("/").count("/") + 1
    return df.select(F.get(parts, F.lit(depth)).alias("kind"), F.element_at(parts, -1).alias("file_name"), F.col("value").alias("html"))


def page_file_listing(spark: SparkSession, root: str) -> DataFrame:
    """(kind, file_name, length) of every file below the kind folders of `root`,
    empty files included. No file is opened.

    A large folder is best split into subfolders, whose names do not matter. The driver
    lists the kinds; tasks list the files and subfolders of each kind, and then of
    each subfolder, so no task holds more than one folder's names.
    """
    base = _folder(spark, root)
    store = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    kinds = [(name, name) for f in store.listStatus(base) if f.isDirectory() and (name := f.getPath().getName())[0] not in "._"]

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, top = FileSystem.from_uri(root)
        for batch in batches:
            for kind, folder in zip(batch.column("kind").to_pylist(), batch.column("folder").to_pylist()):
                found = fs.get_file_info(FileSelector(f"{top}/{folder}"))
                for i in range(0, len(found), FILES_AT_ONCE):
                    part = found[i : i + FILES_AT_ONCE]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([kind] * len(part)), pa.array([f.base_name for f in part]),
                        pa.array([f.size if f.is_file else None for f in part], pa.int64()),
                        pa.array([None if f.is_file else f"{folder}/{f.base_name}" for f in part], pa.string()),
                    ], ["kind", "file_name", "length", "folder"])

    def entries(folders: DataFrame) -> DataFrame:
        found = folders.mapInArrow(listed, "kind string, file_name string, length bigint, folder string")
        return found.where(~F.col("file_name").rlike("^[._]"))

    first = entries(spark.createDataFrame(kinds, "kind string, folder string").repartition(max(1, len(kinds)), "folder"))
    below = written(first, "folders")
    tasks = max(1, min(below.where("folder is not null").count(), LISTING_TASKS))
    deeper = entries(below.where("folder is not null").select("kind", "folder").repartition(tasks, "folder"))
    return below.unionByName(deeper).where("folder is null").select("kind", "file_name", "length")
