"""Write web pages to WARC archives and read archives back.

Writing: each page is an HTTP response record whose body is framed as chunks
(Transfer-Encoding: chunked). A record longer than `segment_bytes` is split
into a first segment and continuation records. Of pages with equal payloads,
the one with the smallest page id is written in full; the others are revisit
records that refer to it.

Reading: records are parsed from each archive file. Continuation records are
grouped by the identifier of the record they continue, ordered by segment
number, joined, and checked against the total length that the last one states;
then the chunk framing is decoded. Records in one piece skip that grouping.
A record with missing segments or a wrong length is an error of the archive
and is returned with a null payload.

A null page is an empty payload. Rows equal in page id and payload are one
capture. A null page id is written as an empty identifier and comes back null.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm.common import add_columns, arrow_schema, stored, to_batch
from feedlens.plans.workspace import scratch_folder

BREAK = "\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
#: RFC 4648: the 32 digits of base32 for the values 0 to 31, and Java's digits for the same values.
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
JAVA_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"

RECORD = (
    "record_id string, record_type string, refers_to string, payload_digest string, "
    "origin_id string, segment int, total_length bigint, block binary"
)


def base32(digest: Column) -> Column:
    """A hexadecimal SHA-1 in base32: each 5 digits (20 bits) are 4 base32 digits."""
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), JAVA_32, BASE32)


def _chunked(rows: Iterable[tuple], chunk_bytes: int, segment_bytes: int) -> Iterator[tuple]:
    """(segment number, count of segments, total length, block) lists for each payload."""
    for (payload,) in rows:
        body = bytearray(HTTP_HEAD.encode())
        for i in range(0, len(payload), chunk_bytes):
            chunk = payload[i : i + chunk_bytes]
            body += b"%x\r\n%b\r\n" % (len(chunk), chunk)
        body += b"0\r\n\r\n"
        yield ([bytes(body[i : i + segment_bytes]) for i in range(0, len(body), segment_bytes)], len(body))


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(BREAK)), F.lit(""))


def write_warc(
    pages: DataFrame, path: str, min_revisit_bytes: int = 0, chunk_bytes: int = 8192,
    segment_bytes: int = 65536, records_per_file: int = 2000,
) -> None:
    """Write `pages` (page_id, html) as gzipped archives below `path`.

    Payloads are compared by their SHA-1 digest. Each file holds at most
    `records_per_file` records of at most `segment_bytes`, so a reader can hold
    one file in memory.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    captures = pages.select(F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page"), "page_id", payload.alias("payload"))
    first = (
        captures.select("page_id", F.sha1("payload").alias("sha1"))
        .groupBy("sha1").agg(F.min("page_id").alias("first"))
        # Lets adaptive execution split the join for a payload that very many pages share.
        .hint("rebalance")
    )
    typed = captures.withColumn("sha1", F.sha1("payload")).join(first, "sha1")
    revisit = (F.octet_length("payload") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first"))
    typed = typed.select(
        "page", "sha1", base32(F.col("sha1")).alias("digest"),
        F.when(revisit, F.col("first").cast("string")).alias("first"),
        F.when(revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
    )
    blocks = add_columns(
        typed, ["page", "sha1", "digest", "first"], ["payload"],
        lambda rows: _chunked(rows, chunk_bytes, segment_bytes), "blocks array<binary>, total bigint",
    )
    record = blocks.select("*", F.posexplode("blocks").alias("pos", "block"))
    is_first, count = F.col("pos") == 0, F.size("blocks")

    def name(page: Column, segment: Column) -> Column:
        part = F.when(segment > 0, F.concat(F.lit("/"), segment.cast("string"))).otherwise(F.lit(""))
        return F.concat(F.lit("<urn:page:"), page, F.lit(":"), F.col("sha1"), part, F.lit(">"))

    kind = F.when(~is_first, "continuation").when(F.col("first").isNotNull(), "revisit").otherwise("response")
    text = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", kind),
        _header("WARC-Record-ID", name(F.col("page"), F.col("pos"))),
        _header("WARC-Refers-To", F.when(is_first & F.col("first").isNotNull(), name(F.col("first"), F.lit(0)))),
        _header("WARC-Payload-Digest", F.when(is_first, F.concat(F.lit("sha1:"), F.col("digest")))),
        _header("WARC-Segment-Number", F.when(count > 1, F.col("pos") + 1)),
        _header("WARC-Segment-Origin-ID", F.when(~is_first, name(F.col("page"), F.lit(0)))),
        _header("WARC-Segment-Total-Length", F.when(~is_first & (F.col("pos") == count - 1), F.col("total"))),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", F.octet_length("block")),
        F.lit(BREAK), F.col("block").cast("string"), F.lit("\r\n\r"),
    )
    # The line end that the text writer adds completes the record's closing CR LF CR LF.
    (
        record.select(text.alias("value")).write.option("compression", "gzip")
        .option("lineSep", "\n").option("maxRecordsPerFile", records_per_file).text(path)
    )


def parse_records(data: bytes) -> Iterator[tuple]:
    """The records of one archive, in the order of RECORD."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split(BREAK)
        head = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        start = end + 4
        at = start + int(head["content-length"])
        segment, total = head.get("warc-segment-number"), head.get("warc-segment-total-length")
        yield (
            head["warc-record-id"], head["warc-type"], head.get("warc-refers-to"),
            head.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            head.get("warc-segment-origin-id", head["warc-record-id"]) if segment else None,
            int(segment) if segment else None, int(total) if total else None, data[start:at],
        )
        at += 4


def decode_chunks(body: bytes) -> bytes | None:
    """The payload of a body in chunked transfer framing; null if it breaks off."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        size = int(body[at:end].split(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2
    return None


def http_payload(block: bytes | None) -> bytes | None:
    if block is None:
        return None
    head, _, body = block.partition(b"\r\n\r\n")
    return decode_chunks(body) if re.search(rb"(?i)transfer-encoding:\s*chunked", head) else body


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """(record_id, record_type, refers_to, payload_digest, payload) per record below `path`."""
    import gzip

    files = spark.read.format("binaryFile").load(path).select("content")
    schema = arrow_schema(files, RECORD)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows: list[tuple] = []
                for row in parse_records(gzip.decompress(content.as_py())):
                    rows.append(row)
                    if len(rows) == 200:
                        yield to_batch(rows, schema)
                        rows = []
                yield to_batch(rows, schema)

    records = files.mapInArrow(parse, T._parse_datatype_string(RECORD))
    columns = ["record_id", "record_type", "refers_to", "payload_digest"]
    whole = records.where(F.col("segment").isNull()).select(*columns, "block")
    first = [F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in columns[1:]]
    # Copies of a segment count once; a set's order is the segment number.
    parts = F.array_sort(F.collect_set(F.struct("segment", "block")))
    joined = (
        records.where(F.col("segment").isNotNull())
        .groupBy(F.col("origin_id").alias("record_id"))
        .agg(*first, parts.alias("parts"), F.max("total_length").alias("total"))
        .withColumn("block", F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p["block"])))
        .select(*columns, F.when(F.octet_length("block") == F.col("total"), F.col("block")).alias("block"))
    )
    return add_columns(
        whole.unionByName(joined), columns, ["block"],
        lambda rows: ((http_payload(block),) for (block,) in rows), "payload binary",
    )


def archive_round_trip(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Archive the pages, read the archives back, and report what each record
    holds: payload size and digest, and for a revisit the page it refers to,
    whose payload it shares."""
    spark = pages.sparkSession
    path = scratch_folder(spark, "warc")
    write_warc(pages, path, min_revisit_bytes)
    record = read_warc(spark, path)
    found = stored(
        record.select(
            "record_id", "record_type", "refers_to", F.octet_length("payload").cast("bigint").alias("bytes"),
            F.when(F.col("record_type") == "response", F.sha1("payload")).alias("sha1"), "payload_digest",
        ).distinct(),
        "warc-records",
    )
    full = found.where(F.col("record_type") == "response").select(F.col("record_id").alias("refers_to"), F.col("bytes").alias("full"))
    key = pages.schema["page_id"].dataType

    def page(name: str) -> Column:
        return F.nullif(F.regexp_extract(name, r"(?s)^<urn:page:(.*):[0-9a-f]{40}>$", 1), F.lit("")).cast(key)

    return found.join(full, "refers_to", "left").select(
        page("record_id").alias("page_id"), F.coalesce("full", "bytes").alias("payload_bytes"),
        F.coalesce(base32(F.col("sha1")), "payload_digest").alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"),
    )
