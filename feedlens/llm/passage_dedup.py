"""Remove passages that an earlier document already has, byte by byte.

Every string of `size` bytes that also starts in a document with a smaller id
is a repeat, and all bytes it covers go. The method is prefix-free parsing:

1. Triggers. A rolling hash is taken of every 16 bytes; in each string of
   `size` bytes the place with the smallest hash is its trigger. Equal strings
   have equal triggers, so only texts around triggers that several documents
   share can repeat.
2. Dictionary and parse. Each shared trigger's phrase is the text of all
   strings that it is the trigger of. Equal phrases are one dictionary entry;
   the parse says where each document has them.
3. Corpus order. The suffixes of the dictionary's phrases are sorted by their
   first `size` bytes. Equal neighbours are the repeats, and the smallest
   document id among their occurrences is the one that keeps them.

Of equal texts only the one with the smallest id takes part; the others are
repeats as a whole.

The phrases of a trigger arrive in order of document id and are handled a few
thousand at a time; between these, only the trigger's distinct strings are
held. A trigger of more than `LARGE_GROUP` phrases can have any number of
these, so its phrases are cut into pieces of at most three strings, grouped by
the bytes that the three have in common. Equal strings still meet, and a group
has at most 3 * 2^16 distinct ones. Hashes only select candidates; the bytes
themselves are compared.

Null and empty texts, and texts shorter than `size`, have no repeats. Rows
that repeat a document id are one document and get the union of its repeats.
Rows without an id are not compared and keep their whole text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.common import add_columns
from feedlens.llm.shingles import mix

TRIGGER_BYTES = 16
#: 48 bits tell the triggers of a hundred terabytes apart well enough to select
#: candidates, and take a quarter less room in the shuffles than 64.
TRIGGER_MASK = np.uint64((1 << 48) - 1)
LARGE_GROUP = 10_000
PIECE = 3
ROWS_AT_ONCE = 5000
_BASE = 0x9E3779B97F4A7C15


def rolling_hash(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of every `size` bytes, built from hashes of 1, 2, 4, ... bytes."""
    part, length, power = data.astype(np.uint64) + np.uint64(1), 1, _BASE
    whole, done = None, 0
    while True:
        if size & length:
            if whole is None:
                whole = part
            else:
                n = len(data) - done - length + 1
                whole = whole[:n] * np.uint64(power) + part[done : done + n]
            done += length
        if done == size:
            return mix(whole)
        part = part[:-length] * np.uint64(power) + part[length:]
        power = power * power % (1 << 64)
        length *= 2


def triggers(text: bytes, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, start, end, place) of each trigger: it is that of the strings starting in [start, end)."""
    data = np.frombuffer(text, np.uint8)
    if len(data) < size:
        return tuple(np.empty((4, 0), np.int64))
    grams = rolling_hash(data, TRIGGER_BYTES)
    low = np.uint64(0xFFFFFFFF)
    least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    span, want = 1, size - TRIGGER_BYTES + 1
    while span < want:
        step = min(span, want - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    place = (least & low).astype(np.int64)
    start = np.flatnonzero(np.diff(place, prepend=-1))
    return (grams[place[start]] & TRIGGER_MASK).view(np.int64), start, np.append(start[1:], len(place)), place[start]


def pieces(text: bytes, size: int, start: np.ndarray, end: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, start, end) of the pieces of phrases. Strings are in one piece when
    their distances to the trigger, divided by `PIECE`, are equal; the hash is
    that of the bytes which all strings of such a piece have."""
    string = np.concatenate([np.arange(a, b) for a, b in zip(start, end)])
    trigger = np.repeat(place, end - start)
    common = trigger - (trigger - string) // PIECE * PIECE
    first = np.flatnonzero((np.diff(common, prepend=-1) != 0) | (np.diff(trigger, prepend=-1) != 0))
    last = np.append(first[1:], len(string)) - 1
    hashes = rolling_hash(np.frombuffer(text, np.uint8), size - PIECE + 1)[common[first]]
    return (hashes & TRIGGER_MASK).view(np.int64), string[first], string[last] + 1


def first_copies(texts: DataFrame, size: int) -> DataFrame:
    """(doc_id, first): the smallest id of every distinct text that is long enough to repeat."""
    long = texts.where(F.octet_length("text") >= size)
    return (
        long.groupBy(F.sha2("text", 256)).agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", F.lit(True).alias("first")).distinct()
    )


def shared_triggers(texts: DataFrame, size: int) -> DataFrame:
    """(doc_id, shared): each document's triggers that another document has too,
    those of large groups as their complement, a negative number."""
    def own(rows: Iterable[tuple]) -> Iterator[tuple]:
        for (text,) in rows:
            yield (triggers(text or b"", size)[0],)

    trigger = add_columns(texts, ["doc_id"], ["text"], own, "found array<bigint>").select("doc_id", F.explode("found").alias("trigger"))
    holders = Window.partitionBy("trigger")
    return (
        trigger.select(
            "doc_id", "trigger", F.min("doc_id").over(holders).alias("low"), F.max("doc_id").over(holders).alias("high"),
            F.count("*").over(holders).alias("phrases"),
        )
        .where("low < high")
        .select("doc_id", F.when(F.col("phrases") > LARGE_GROUP, F.bitwise_not("trigger")).otherwise(F.col("trigger")).alias("trigger"))
        .groupBy("doc_id").agg(F.collect_set("trigger").alias("shared"))
    )


def phrases(texts: DataFrame, shared: DataFrame, size: int) -> DataFrame:
    """(trigger, doc_id, start, phrase): the parse, restricted to shared triggers.
    Pieces of phrases have their own hash as trigger."""
    key = texts.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list[tuple]) -> pa.RecordBatch:
            ids, hashes, starts, found = zip(*rows)
            return pa.RecordBatch.from_arrays([
                pa.array(np.concatenate(hashes)), pa.array(np.repeat(np.array(ids), [len(s) for s in starts])),
                pa.array(np.concatenate(starts)), pa.array([p for ps in found for p in ps], pa.binary()),
            ], ["trigger", "doc_id", "start", "phrase"])

        for whole in batches:
            rows, held = [], 0
            for doc_id, text, wanted in zip(*[whole.column(c) for c in ("doc_id", "text", "shared")]):
                data = text.as_py() or b""
                found, shared_here = triggers(data, size), wanted.values.to_numpy()
                known, large = np.isin(found[0], shared_here), np.isin(~found[0], shared_here)
                hashes, start, end = (x[known] for x in found[:3])
                if large.any():
                    cuts = pieces(data, size, *(x[large] for x in found[1:]))
                    hashes, start, end = (np.concatenate(x) for x in zip((hashes, start, end), cuts))
                rows.append((doc_id.as_py(), hashes, start, [data[a : b + size - 1] for a, b in zip(start.tolist(), end.tolist())]))
                held += len(start)
                if held > 50_000:
                    yield batch(rows)
                    rows, held = [], 0
            if rows:
                yield batch(rows)

    return texts.join(shared, "doc_id").mapInArrow(cut, f"trigger bigint, doc_id {key}, start bigint, phrase binary")


class Repeats:
    """Finds repeats among phrases that arrive ordered by trigger and document id."""

    def __init__(self, size: int):
        self.size = size
        self.trigger, self.first = None, {}  # the last trigger's strings and their smallest ids

    def find(self, trigger: np.ndarray, doc: np.ndarray, start: np.ndarray, phrase: list[bytes]) -> tuple[np.ndarray, ...]:
        """(document id, from, to) of repeated bytes."""
        number: dict[bytes, int] = {}
        entry = np.array([number.setdefault(p, len(number)) for p in phrase])
        _, at = np.unique(entry, return_index=True)  # where each entry occurs first
        lengths = np.array([len(p) - self.size + 1 for p in number])
        text = np.frombuffer(b"".join(number), np.uint8)
        begin = np.cumsum(lengths + self.size - 1) - lengths - self.size + 1
        offset = np.cumsum(lengths) - lengths
        suffix = np.arange(lengths.sum()) + np.repeat(begin - offset, lengths)
        strings = np.lib.stride_tricks.sliding_window_view(text, self.size)[suffix].view(f"V{self.size}").ravel()
        order = np.argsort(strings.view(f"S{self.size}"), kind="stable")
        ordered = strings[order]
        group = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
        owner = np.repeat(doc[at], lengths)
        least = np.full(group[-1] + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, group, owner[order])
        first = np.empty(len(order), np.int64)
        first[order] = least[group]

        of = np.repeat(trigger[at], lengths)
        if self.trigger == trigger[0]:
            for i in np.flatnonzero(of == self.trigger).tolist():
                first[i] = min(first[i], self.first.get(strings[i].tobytes(), first[i]))
        else:
            self.first = {}
        if self.trigger != trigger[-1]:
            self.first = {}
        self.trigger = trigger[-1]
        self.first |= {strings[i].tobytes(): int(first[i]) for i in np.flatnonzero(of == self.trigger).tolist()}

        n = lengths[entry]
        row = np.repeat(np.arange(len(entry)), n)
        inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        gone = first[offset[entry][row] + inner] < doc[row]
        # Runs of repeats within a row become one range of bytes.
        new_row = np.append(True, row[1:] != row[:-1])
        opens = gone & (new_row | ~np.append(False, gone[:-1]))
        closes = gone & (np.append(new_row[1:], True) | ~np.append(gone[1:], False))
        return doc[row[opens]], start[row[opens]] + inner[opens], start[row[closes]] + inner[closes] + self.size


def repeated_ranges(texts: DataFrame, size: int) -> DataFrame:
    """(doc_id, ranges): ranges of bytes to remove, in no order, possibly overlapping."""
    parse = phrases(texts, shared_triggers(texts, size), size)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeats = Repeats(size)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                part = whole.slice(at, ROWS_AT_ONCE)
                numbers = [part.column(c).to_numpy() for c in ("trigger", "doc_id", "start")]
                found = repeats.find(*numbers, part.column("phrase").to_pylist())
                yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in found], ["doc_id", "start", "end"])

    ordered = parse.repartition("trigger").sortWithinPartitions("trigger", "doc_id")
    return (
        ordered.mapInArrow(find, "doc_id bigint, start bigint, end bigint")
        .groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    )


def cut_ranges(text: bytes, ranges: list[dict]) -> tuple[bytes, int]:
    """What is left of the text, and the number of separate runs removed."""
    kept, at, runs, end = [], 0, 0, -1
    for r in sorted(ranges, key=lambda r: r["start"]):
        if r["start"] > end:
            kept.append(text[at : r["start"]])
            runs += 1
        end = at = max(end, r["end"])
    return b"".join([*kept, text[at:]]), runs


def remove_repeats(docs: DataFrame, size: int = 50) -> DataFrame:
    """(doc_id, n_bytes, n_spans, kept): per document its length, the number of
    runs removed, and the bytes left. Characters can be cut where a repeat
    starts or ends within one."""
    scanned = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    )
    # Digests are taken from the scan, so that their filter does not ask for
    # another exchange of the texts: all joins below read this one.
    firsts = first_copies(scanned, size)
    texts = scanned.repartition("doc_id")
    length = F.octet_length("text").cast("bigint")
    whole = F.array(F.struct(F.lit(0).cast("bigint").alias("start"), length.alias("end")))

    def cut(rows: Iterable[tuple]) -> Iterator[tuple]:
        for text, ranges in rows:
            kept, runs = cut_ranges(text, ranges or [])
            yield len(text), runs, kept

    repeated = repeated_ranges(texts.join(firsts, "doc_id").select("doc_id", "text"), size)
    found = texts.join(firsts, "doc_id", "left").join(repeated, "doc_id", "left").select(
        "doc_id", "text", F.when(F.col("first") | (length < size), F.col("ranges")).otherwise(whole).alias("ranges")
    )
    nameless = docs.where(F.col("doc_id").isNull()).select(
        F.col("doc_id").cast("bigint"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("kept")
    )
    return add_columns(found, ["doc_id"], ["text", "ranges"], cut, "n_bytes bigint, n_spans bigint, kept binary").unionByName(
        nameless.select("doc_id", F.octet_length("kept").cast("bigint").alias("n_bytes"), F.lit(0).cast("bigint").alias("n_spans"), "kept")
    )


def repeats_report(docs: DataFrame, size: int = 50) -> DataFrame:
    return remove_repeats(docs, size).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
