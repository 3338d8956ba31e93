"""Link documents whose sets of word n-grams are similar, and group them.

Two documents are linked when the Jaccard similarity of their n-gram sets is
at least `percent` / 100. Only documents that share one of their rarest n-grams
can be that similar, so the join works on a prefix of each set:

1. n-grams are ordered by how common they are in the corpus, rarest first, and
   each document gives the first quarter (for 75 percent) of its set.
2. Documents with equal sets are represented by the one with the smallest id.
3. Documents that share a prefix n-gram become a candidate pair if their sizes
   and the n-gram's positions still allow the similarity, and if the spread of
   their n-grams over ranges of hash values does not rule it out.
4. Each candidate pair is verified once, on the full sets.

A group of n near copies would give n * n / 2 pairs. So candidates are made in
two rounds. First, the documents of an n-gram are only paired with the one that has
the fewest rarer n-grams: changes add rare ones, so this is most likely the one that
the others were copied from. Then the groups found so far are known, and pairs are made between
different groups only, without those of the first round. No link between different
groups is lost, and all links within a group lead to the same result.

Texts that are null or have no words are linked with nothing. A text of fewer
words than n has one n-gram, its whole sequence. Rows that repeat a document id
are one document. Rows without an id are not compared and have no component.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.bucket_counts import count_buckets
from feedlens.llm.common import add_columns, stored
from feedlens.llm.components import connected_components
from feedlens.llm.shingles import run_hashes, word_hashes

#: N-grams are counted in 2^17 to 2^20 counters, more of them in a larger corpus:
#: one for about 64 n-grams. The counts decide the order, and so the cost, only.
COUNT_BITS = range(17, 21)
BYTES_PER_COUNTER = 400
RANGES = 16
#: Bits of an n-gram's hash that are left out where it only selects candidates: 48
#: tell the n-grams of a hundred terabytes apart well enough, and take less room.
SPARE_BITS = np.uint64(16)
MAP_ROWS = 1 << 17


def ngram_set(text: bytes | None, n: int) -> np.ndarray:
    """The sorted hashes of a text's distinct word n-grams, A-Z in lower case."""
    words = word_hashes(text.lower()) if text else np.empty(0, np.uint64)
    return np.unique(run_hashes(words, max(1, min(n, len(words)))))


def _least(percent: int, size):
    """The smallest integer that is at least `percent` / 100 of `size`."""
    return -(-percent * size // 100)


def prefixes(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document: size and checksums of its set, how the set spreads over
    ranges of hash values, and its rarest n-grams, rarest first."""
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max((size // BYTES_PER_COUNTER).bit_length(), COUNT_BITS[0]), COUNT_BITS[-1])
    shift = np.uint64(64 - bits)
    counts = docs.sparkSession.sparkContext.broadcast(
        count_buckets(docs, lambda text: (ngram_set(text, n) >> shift).astype(np.int64), bits).clip(max=2**32 - 1).astype(np.uint32)
    )

    def describe(rows: Iterable[tuple]) -> Iterator[tuple]:
        for (text,) in rows:
            grams = ngram_set(text, n)
            size = len(grams)
            first = size - _least(percent, size) + 1 if size else 0
            order = np.argsort(counts.value[(grams >> shift).astype(np.int64)], kind="stable")[:first]
            spread = np.bincount((grams >> np.uint64(60)).astype(np.int64), minlength=RANGES)
            signed = grams.view(np.int64)
            yield (
                size, int(signed.sum()), int(np.bitwise_xor.reduce(signed)) if size else 0,
                spread.tolist(), (grams[order] >> SPARE_BITS).view(np.int64),
            )

    return add_columns(
        docs, ["doc_id"], ["text"], describe, "size int, total bigint, mixed bigint, spread array<int>, prefix array<bigint>"
    )


def required_overlap(percent: int, a: Column, b: Column) -> Column:
    """The fewest common n-grams of two sets of these sizes that are similar enough."""
    return F.ceil(F.lit(percent) * (a + b) / F.lit(100 + percent))


def _possible(percent: int, size: Column, pos: Column, other_size: Column, other_pos: Column) -> Column:
    """Length and positional filter: what follows the shared n-gram must suffice."""
    left = F.least(size - pos, other_size - other_pos)
    return (F.least(size, other_size) * 100 >= F.greatest(size, other_size) * percent) & (
        left >= required_overlap(percent, size, other_size)
    )


def likely_among(text: DataFrame, pairs: DataFrame, side: str) -> DataFrame:
    """The texts of documents on one side of the pairs, and a few others: most texts
    are in no pair, and need not be shuffled to find that out.

    Ids are looked up in a bitmap of `MAP_ROWS` rows of 64 bits, whatever the number
    of pairs. The more ids it holds, the more other texts pass.
    """
    def place(doc_id: str) -> tuple[Column, Column]:
        h = F.xxhash64(doc_id)
        bit = F.shiftrightunsigned(h, 58).cast("int")
        return F.pmod(h, F.lit(MAP_ROWS)), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)

    row, bit = place(side)
    bitmap = pairs.groupBy(row.alias("row")).agg(F.bit_or(bit).alias("bits"))
    row, bit = place("doc_id")
    return (
        text.withColumn("row", row).join(F.broadcast(bitmap), "row").where(F.col("bits").bitwiseAND(bit) != 0)
        .select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}"))
    )


def verified(pairs: DataFrame, docs: DataFrame, sets: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of the candidate `pairs` (a, b) that are similar enough."""
    spread = sets.select("doc_id", "size", "spread")
    a, b = (spread.select(*[F.col(c).alias(f"{c}_{side}") for c in spread.columns]) for side in "ab")
    apart = F.aggregate(F.zip_with("spread_a", "spread_b", lambda x, y: F.abs(x - y)), F.lit(0), lambda t, x: t + x)
    both = F.col("size_a") + F.col("size_b")
    near = (
        pairs.join(a, F.col("a") == F.col("doc_id_a")).join(b, F.col("b") == F.col("doc_id_b"))
        .where(apart <= both - 2 * required_overlap(percent, F.col("size_a"), F.col("size_b")))
        .select("a", "b")
    )
    near = stored(near, "candidate-pairs")
    text = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    texts = near.join(likely_among(text, near, "b"), "b").join(likely_among(text, near, "a"), "a")

    def compare(rows: Iterable[tuple]) -> Iterator[tuple]:
        last, grams = None, None
        for text_a, text_b in rows:
            if text_a != last:
                last, grams = text_a, ngram_set(text_a, n)
            other = ngram_set(text_b, n)
            common = len(np.intersect1d(grams, other, assume_unique=True))
            yield (100 * common >= percent * (len(grams) + len(other) - common),)

    return add_columns(texts, ["a", "b"], ["text_a", "text_b"], compare, "similar boolean").where("similar").select("a", "b")


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id): the size of each document's set, and
    the smallest id among the documents that links lead to, itself included."""
    sets = stored(prefixes(docs, n, percent), "ngram-prefixes")
    compared = sets.where("size > 0 and doc_id is not null")
    equal = ["size", "total", "mixed"]
    firsts = stored(compared.groupBy(*equal).agg(F.min("doc_id").alias("first")), "first-copies")
    entry = (
        compared.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
        .select("doc_id", "size", F.posexplode("prefix").alias("pos", "gram"))
        .select("gram", "doc_id", "size", "pos").repartition("gram")
    )
    # This one exchange tells which n-grams are shared, and with whom each document is paired first.
    holders = Window.partitionBy("gram")
    leader = F.min(F.struct("pos", "doc_id", "size")).over(holders)
    entry = stored(
        entry.select("*", leader.alias("l"), F.count("*").over(holders).alias("held")).where("held > 1").drop("held"), "shared-ngrams"
    )
    star = (
        entry
        .where((F.col("doc_id") != F.col("l.doc_id")) & _possible(percent, F.col("size"), F.col("pos"), F.col("l.size"), F.col("l.pos")))
        .select(F.col("l.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct()
    )
    star = stored(star, "first-pairs")
    links = stored(verified(star, docs, sets, n, percent), "similar-pairs")

    group = connected_components(links).withColumnRenamed("node", "doc_id")
    known = entry.drop("l").join(group, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    main = known.groupBy("gram").agg(
        F.min(F.struct("pos", "doc_id", "component"))["component"].alias("main"),
        F.min("component").alias("low"), F.max("component").alias("high"),
    ).where("low < high").select("gram", "main")
    # Similar documents share many n-grams. They are paired at the first of a run that both have.
    before = F.lag("gram").over(Window.partitionBy("doc_id").orderBy("pos"))
    mixed = stored(known.join(main, "gram").withColumn("before", before), "mixed-ngrams")
    outside = mixed.where("component != main").drop("main")
    other = mixed.select("gram", *[F.col(c).alias(f"other_{c}") for c in ("doc_id", "size", "pos", "component", "main", "before")])
    # A pair of two documents outside the main group appears from both sides; one is enough.
    once = (F.col("other_component") == F.col("other_main")) | (F.col("doc_id") < F.col("other_doc_id"))
    between = (
        outside.join(other, "gram")
        .where(
            (F.col("component") != F.col("other_component")) & once & ~F.coalesce(F.col("before") == F.col("other_before"), F.lit(False))
            & _possible(percent, F.col("size"), F.col("pos"), F.col("other_size"), F.col("other_pos"))
        )
        .select(F.least("doc_id", "other_doc_id").alias("a"), F.greatest("doc_id", "other_doc_id").alias("b")).distinct()
        .join(star, ["a", "b"], "left_anti")
    )
    links = links.unionByName(verified(between, docs, sets, n, percent))

    final = connected_components(links).withColumnRenamed("node", "first")
    named = firsts.join(final, "first", "left").select(*equal, F.coalesce("component", "first").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return sets.join(named, equal, "left").select(
        "doc_id", F.col("size").cast("bigint").alias("n_shingles"), component.alias("component_id")
    )


def keep_one_per_group(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """The documents, all columns kept, without those that have a similar one with a smaller id."""
    copies = similar_groups(docs, n, percent).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
