"""Draw the documents that are most like a target, by importance resampling.

Texts are described by hashed features: single words and pairs of neighbours.
A bucket's gain is the log of how much more common its features are in the target
than in the whole corpus; a document's weight is the mean gain of its features.
Adding Gumbel noise that follows from the seed and the document's id to the
weights, and keeping the highest scores, draws without replacement in
proportion to the weights.

The lowest score that is drawn is found by quickselect. A few random pivot keys
are taken from the rows still in question, and one scan counts how many rows lie
before, at and after each; only those between two neighbouring pivots stay in
question. Keys are pairs of score and id, so ties need no special care. Only
the drawn rows are then sorted, over all tasks, and ranked by their place in
their partition and the sizes of the partitions before it.

Null and empty texts have no features and weigh 0. Rows without an id share the
noise of an empty id and follow others of the same score. Repeated rows are
separate documents; of equal ones at the limit, any are drawn.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import islice
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.bucket_counts import count_buckets
from feedlens.llm.common import add_columns, stored
from feedlens.llm.decontamination import words

BUCKETS = 10_000
PIVOTS = 15
LAST_ID = (1 << 63) - 1


def feature_buckets(words: list[bytes], buckets: int = BUCKETS) -> np.ndarray:
    """The bucket of every word and of every pair of neighbours, joined by a space."""
    single = list(map(crc32, words))
    # A checksum goes on from that of the text before it.
    pairs = map(crc32, [b" " + w for w in islice(words, 1, None)], single)
    return np.array([*single, *pairs], np.int64) % buckets


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus."""
    in_corpus, in_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([
        math.floor(1000 * math.log((t + 1.0) * in_corpus / ((s + 1.0) * in_target)))
        for s, t in zip(corpus.tolist(), target.tolist())
    ], np.int64)


def noise(seed: int, doc_id: int | None) -> int:
    """Gumbel noise in thousandths."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def scored(docs: DataFrame, target: DataFrame, seed: int, buckets: int = BUCKETS) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) per document."""
    bits = max(4, (buckets - 1).bit_length())

    def count(df: DataFrame) -> np.ndarray:
        return count_buckets(df, lambda text: feature_buckets(words(text), buckets), bits)[:buckets]

    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(count(docs), count(target)))

    def weigh(rows: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            found = words(text)
            features = feature_buckets(found, buckets)
            weight = int(gains.value[features].sum()) // max(1, len(features))
            yield len(found), len(features), weight, weight + noise(seed, doc_id)

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return add_columns(texts, ["doc_id"], ["doc_id", "text"], weigh, "n_words bigint, n_features bigint, weight bigint, score bigint")


def _before(score: Column | int, tie: Column | int) -> Column:
    """Whether a row's key comes before the given one: a higher score, or the same and a smaller id."""
    return (F.col("score") > score) | ((F.col("score") == score) & (F.col("tie") < tie))


def key_at(keys: DataFrame, k: int, seed: int = 0) -> tuple[int, int]:
    """The k-th key (score, tie) of a table, counted from 1, by distributed quickselect."""
    question, turn = keys, seed
    while True:
        turn += 1
        drawn = question.orderBy(F.xxhash64("score", "tie", F.lit(turn))).limit(PIVOTS).collect()
        pivots = sorted({(r["score"], r["tie"]) for r in drawn}, key=lambda p: (-p[0], p[1]))
        counts = question.agg(*[
            F.count_if(test) for score, tie in pivots
            for test in (_before(score, tie), (F.col("score") == score) & (F.col("tie") == tie))
        ]).first()
        low, high, passed = None, None, 0
        for pivot, before, equal in zip(pivots, counts[::2], counts[1::2]):
            if before < k <= before + equal:
                return pivot
            if k <= before:
                high = pivot
                break
            low, passed = pivot, before + equal
        k -= passed
        if low:
            question = question.where(~_before(*low) & ~((F.col("score") == low[0]) & (F.col("tie") == low[1])))
        if high:
            question = question.where(_before(*high))


def ranked(rows: DataFrame) -> DataFrame:
    """The rows with their `rank` by key, from 1. Each task sorts and numbers one range of keys."""
    place = F.monotonically_increasing_id()  # partition << 33 | place in the partition
    ordered = stored(rows.orderBy(F.desc("score"), "tie").withColumn("place", place), "drawn")
    part = F.shiftright("place", 33)
    sizes = dict(ordered.groupBy(part.alias("part")).count().collect())
    before, start = 0, []
    for p in sorted(sizes):
        start.append((p, before))
        before += sizes[p]
    starts = F.broadcast(ordered.sparkSession.createDataFrame(start, "part bigint, before bigint"))
    inside = F.col("place").bitwiseAND((1 << 33) - 1)
    return ordered.join(starts, part == F.col("part")).withColumn("rank", F.col("before") + inside + 1)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) per document; of those with at least
    `min_words` words, `percent` in a hundred are drawn and have a rank."""
    table = stored(
        scored(docs, target, seed).withColumn("tie", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST_ID))), "importance-scores"
    )
    columns = ["doc_id", "n_features", "weight", "score"]
    long_enough = F.col("n_words") >= min_words
    k = table.where(long_enough).count() * percent // 100
    if not k:
        return table.select(*columns, F.lit(None).cast("bigint").alias("rank"))
    last = key_at(table.where(long_enough).select("score", "tie"), k)
    drawn = long_enough & (_before(*last) | ((F.col("score") == last[0]) & (F.col("tie") == last[1])))
    rank = F.when(F.col("rank") <= k, F.col("rank")).alias("rank")
    return ranked(table.where(drawn)).select(*columns, rank).unionByName(
        table.where(~drawn).select(*columns, F.lit(None).cast("bigint").alias("rank"))
    )
