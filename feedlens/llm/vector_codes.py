"""Compress vectors to short codes by product quantization.

Every component becomes a whole number, `floor(SCALE * x)`, and every vector is
cut into equal parts. Each position of a part has its own codebook, which starts
with the vectors of the smallest ids and is refined in rounds: all parts are
assigned to their nearest entry, then each entry moves to the mean of its parts.
A vector's code names the nearest entry of each part. All arithmetic is on
integers, so the result depends neither on the order of rows nor on how
they are spread over tasks.

The nearest entry is found by Orchard's search. Every entry has a list of all
entries, nearest first. The search walks the list of the best entry so far; once
it meets a better one, it goes on with that one's list. Entries already seen are
marked and not measured again, and the walk ends at an entry more than twice as
far from the best one as the vector is: no later one can be nearer.

Tasks only send sums for each entry, which has a fixed size. Vectors are read
again in every round and never shuffled.

Vectors that are null or hold a null or non-finite component are dropped. Shorter
vectors than the longest are filled up with zeros, and so is the last part.
Repeated rows count each time. Components so large that squared distances would
not fit 64 bits count as the largest that fit. Rows without an id come last.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common import stored

SCALE = 4096


class Codebooks:
    """The entries of every part, and each entry's list of neighbours."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries  # part, entry, component
        apart = ((entries[:, :, None] - entries[:, None]) ** 2).sum(-1)
        self.neighbours = apart.argsort(2, kind="stable")
        self.apart = np.take_along_axis(apart, self.neighbours, 2)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For vectors cut into parts (vector, part, component): the nearest entry
        of each part, the first of equally near ones, and its squared distance."""
        n, parts, width = vectors.shape
        wanted = vectors.reshape(-1, width)
        part = np.tile(np.arange(parts), n)
        best, place = np.zeros((2, n * parts), np.int64)
        distance = ((wanted - self.entries[part, 0]) ** 2).sum(1)
        seen = np.zeros((n * parts, self.entries.shape[1]), bool)
        seen[:, 0] = True
        going = np.arange(n * parts)
        while len(going):
            at = part[going], best[going], place[going]
            near = self.apart[at] <= 4 * distance[going]
            going, entry = going[near], self.neighbours[at][near]
            place[going] += 1
            new = ~seen[going, entry]
            row, entry = going[new], entry[new]
            seen[row, entry] = True
            found = ((wanted[row] - self.entries[part[row], entry]) ** 2).sum(1)
            better = (found < distance[row]) | ((found == distance[row]) & (entry < best[row]))
            row = row[better]
            best[row], distance[row], place[row] = entry[better], found[better], 0
            going = going[place[going] < seen.shape[1]]
        return best.reshape(n, parts), distance.reshape(n, parts)

    def digest(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def usable_vectors(table: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(math.inf)) & ~F.isnan(x))
    return table.select("vec_id", "embedding", "label").where(F.col("embedding").isNotNull() & finite)


def whole_numbers(vectors: pa.Array, parts: int, width: int) -> np.ndarray:
    """The vectors' components as integers, cut into `parts` of `width` components."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    scaled = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    largest = math.isqrt((1 << 59) // (parts * width))
    out = np.zeros((len(vectors), parts * width), np.int64)
    out[np.arange(parts * width) < sizes[:, None]] = np.clip(scaled, -largest, largest)
    return out.reshape(-1, parts, width)


def moved_entries(vectors: DataFrame, books: Codebooks) -> np.ndarray:
    """The entries after one round: means of the parts that were nearest to them."""
    parts, entries, width = books.entries.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            cut = whole_numbers(batch.column("embedding"), parts, width)
            nearest, _ = books.nearest(cut)
            counted = np.concatenate([cut, np.ones((len(cut), parts, 1), np.int64)], 2)
            np.add.at(total, (np.arange(parts), nearest), counted)
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(total.ravel()[slot])], ["slot", "total"])

    sums = vectors.select("embedding").mapInArrow(add, "slot bigint, total bigint").groupBy("slot").agg(F.sum("total").alias("total"))
    total = np.zeros(parts * entries * (width + 1), np.int64)
    for r in sums.collect():
        total[r["slot"]] = r["total"]
    total = total.reshape(parts, entries, width + 1)
    count = total[:, :, -1:]
    return np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), books.entries)


def train_codebooks(vectors: DataFrame, parts: int, entries: int, rounds: int) -> Codebooks | None:
    """Codebooks of usable vectors; none if there are no vectors."""
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").toArrow()
    if not len(first):
        return None
    longest = vectors.agg(F.max(F.size("embedding"))).first()[0]
    start = whole_numbers(first.column("embedding").combine_chunks(), parts, max(1, -(-longest // parts)))
    books = Codebooks(start.transpose(1, 0, 2))
    for _ in range(rounds):
        books = Codebooks(moved_entries(vectors, books))
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """(vec_id, label, code, error) per usable vector: two hex digits for each part's
    entry, and the squared distance to these entries."""
    parts, _, width = books.entries.shape

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest, distance = books.nearest(whole_numbers(batch.column("embedding"), parts, width))
            digits = nearest.astype(np.uint8).tobytes().hex()
            codes = [digits[i : i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(codes, pa.string()), pa.array(distance.sum(1))],
                ["vec_id", "label", "code", "error"],
            )

    kept = {f.name: f.dataType.simpleString() for f in vectors.schema}
    return vectors.mapInArrow(encode, f"vec_id {kept['vec_id']}, label {kept['label']}, code string, error bigint")


def compress_vectors(table: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> DataFrame:
    """Per usable vector its code and error, the error summed over all vectors of
    its label (those without one together), and a digest of all codebooks.
    `entries` is at most 256."""
    vectors = usable_vectors(table)
    books = train_codebooks(vectors, parts, entries, rounds)
    if books is None:
        return vectors.select(
            "vec_id", F.lit("").alias("code"), *[F.lit(0).cast("bigint").alias(c) for c in ("error", "label_error")],
            F.lit("").alias("codebooks_sha256"),
        )
    codes = stored(encode_vectors(vectors, books), "vector-codes")
    sums = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).hint("rebalance")
    return codes.join(sums, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )
