"""Counts of hashed n-grams over a whole corpus, as one vector of fixed size.

Every task counts its documents into a vector; vectors are cut into ranges of
buckets, and each range is summed by itself, so no task or driver holds more
than the fixed size, however many documents there are."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 16


def sum_counts(counts: DataFrame, size: int) -> np.ndarray:
    """Sum vectors given as rows (part, counts), a part being a range of
    buckets; the result is one vector of `size`, whatever the number of rows."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, vector in zip(batch.column("part").to_pylist(), batch.column("counts")):
                total[part] = total.get(part, 0) + np.frombuffer(vector.as_py(), np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(total, pa.int32()), pa.array([v.tobytes() for v in total.values()], pa.binary())], ["part", "counts"]
        )

    rows = counts.repartition(PARTS, "part").mapInArrow(add, "part int, counts binary").collect()
    total = np.zeros(size, np.int64)
    for r in rows:
        np.split(total, PARTS)[r["part"]][:] = np.frombuffer(r["counts"], np.int64)
    return total


def split_counts(total: np.ndarray) -> pa.RecordBatch:
    vectors = np.split(total.astype(np.int64), PARTS)
    return pa.RecordBatch.from_arrays(
        [pa.array(range(PARTS), pa.int32()), pa.array([v.tobytes() for v in vectors], pa.binary())], ["part", "counts"]
    )


def count_buckets(docs: DataFrame, buckets: Callable[[bytes], np.ndarray], bits: int) -> np.ndarray:
    """How many n-grams of all documents fall into each of 2^bits buckets;
    `buckets` gives the bucket of every n-gram of a text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << bits, np.int64)
        waiting, held = [], 0
        for batch in batches:
            for text in batch.column("text"):
                if text.is_valid:
                    waiting.append(buckets(text.as_py()))
                    held += len(waiting[-1])
                if held > len(total):
                    total += np.bincount(np.concatenate(waiting), minlength=len(total))
                    waiting, held = [], 0
        if waiting:
            total += np.bincount(np.concatenate(waiting), minlength=len(total))
        yield split_counts(total)

    return sum_counts(docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "part int, counts binary"), 1 << bits)
