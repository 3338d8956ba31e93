"""Drop lines that many documents share.

Lines are compared by a key: white space stripped at both ends, A-Z in lower
case. A key is common when it has at least `min_chars` characters and occurs
in at least `min_docs` documents; its lines stay only in the document with the
smallest id.

Only 16-byte hashes of the keys are grouped and joined; the text itself moves
once, to meet the positions to drop. Counts combine before the shuffle, and
the joins are plain equi-joins, which adaptive execution splits for a line
that a large share of all documents holds.

Null and empty texts are one empty line. Rows that repeat a document id count
as one document: its lines are numbered per row, and a position is dropped in
each of them. Rows without an id keep all their lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common import keyed_rows, lower_ascii, stored, with_text

MARGIN = " \t\n\x0b\x0c\r"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def common_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """(doc_id, dropped): per document the positions, from 0, of its lines to drop."""
    line = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.posexplode(_lines(F.col("text"))))
    key = lower_ascii(F.btrim("col", F.lit(MARGIN)))
    keys = stored(
        line.select("doc_id", "pos", key.alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("doc_id", "pos", F.xxhash64("key").alias("h"), F.xxhash64(F.lit(1), "key").alias("g")),
        "line-keys",
    )
    common = (
        keys.select("h", "g", "doc_id").distinct()
        .groupBy("h", "g").agg(F.count("*").alias("docs"), F.min("doc_id").alias("first"))
        .where(F.col("docs") >= min_docs)
        .select("h", "g", "first").hint("rebalance")
    )
    return (
        keys.join(common, ["h", "g"])
        .where(F.col("doc_id") != F.col("first"))
        .groupBy("doc_id").agg(F.collect_set("pos").alias("dropped"))
    )


def kept_text(text: Column, dropped: Column) -> Column:
    """The lines at other positions than `dropped` (null: none), joined again."""
    def without(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    # The one-element array binds the split lines to a name, so they are made once.
    return F.when(dropped.isNull(), F.coalesce(text, F.lit(""))).otherwise(
        F.transform(F.array(_lines(text)), without)[0]
    )


def drop_common_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """The documents, all columns kept, without their common lines."""
    drops = common_lines(docs, min_chars, min_docs)
    joined = keyed_rows(docs).join(drops, "doc_id", "left")
    text = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept_text(F.col("text"), F.col("dropped")))
    return with_text(joined, text, docs.columns)


def line_dedup_report(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """Per document: lines before, lines dropped, and the digest of what is left."""
    drops = common_lines(docs, min_chars, min_docs)
    return docs.select("doc_id", "text").join(drops, "doc_id", "left").select(
        "doc_id",
        F.size(_lines(F.col("text"))).cast("bigint").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
        F.sha2(kept_text(F.col("text"), F.col("dropped")), 256).alias("kept_sha256"),
    )
