"""Group documents whose SimHash fingerprints differ in few bits.

A fingerprint has a bit for each bit of a 64-bit hash: 1 if more than half of the
text's word n-grams have it set. Fingerprints are linked when at most `distance`
bits differ, and links lead to groups.

Pairs are found by the generalised pigeonhole principle. The bits are dealt into
blocks. If a fingerprint grants its blocks numbers that add up to `distance` + 1,
then every fingerprint linked to it differs in fewer bits than granted in at least
one block. So it looks up all values that are near enough to its own in each block:

1. Bits that go together in this corpus are put into the same block, so that
   common values gather in few blocks.
2. Counts of each block's values tell how many candidates a number would bring.
   Dynamic programming finds the cheapest numbers for every fingerprint, which
   mostly leaves out blocks in which its value is a common one.
3. Each value found is compared with the whole fingerprint.

Documents with equal fingerprints are one fingerprint to all these steps. Groups
of many similar ones would still give all their pairs, so candidates are made in
turns: at first, those who look up a value only meet the most frequent fingerprint
that has it. Once the groups that these links make are known, only pairs of
different groups are compared. No link between different groups is lost.

Null and empty texts have the fingerprint zero and are linked like others. Rows
that repeat an id are separate texts of one document. Rows without an id get the
component of their fingerprint, which other rows name; without those it is null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feedlens.llm.bucket_counts import split_counts, sum_counts
from feedlens.llm.common import add_columns, stored
from feedlens.llm.components import connected_components

SEED = 42
BITS = 64
#: Values are counted in quarters of 16 bits. Blocks are quarters or, in a corpus
#: of more fingerprints than `WIDE_FROM`, halves, whose values are much rarer.
QUARTER = 16
WIDE_FROM = 1 << 21
NGRAMS_AT_ONCE = 50_000
LEADER_TURNS = 2


def fingerprint(text: bytes | None, n: int) -> int:
    """The fingerprint of a text's word n-grams, as a signed 64-bit integer."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    n = min(n, len(words))
    joined = b" ".join(words)
    end = np.cumsum([len(w) + 1 for w in words]) - 1
    start = np.append(0, end[:-1] + 1)[: len(words) - n + 1].tolist()
    end = end[n - 1 :].tolist()
    total = np.zeros(BITS, np.int64)
    for i in range(0, len(start), NGRAMS_AT_ONCE):
        grams = [joined[a:b] for a, b in zip(start[i : i + NGRAMS_AT_ONCE], end[i : i + NGRAMS_AT_ONCE])]
        hashes = np.array(list(map(xxh64_intdigest, grams, repeat(SEED))), ">u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > len(start)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, n: int = 3) -> DataFrame:
    """(doc_id, fingerprint) per document."""
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return add_columns(texts, ["doc_id"], ["text"], lambda rows: ((fingerprint(t, n),) for (t,) in rows), "fingerprint bigint")


def bits_of(prints: np.ndarray) -> np.ndarray:
    """A row of 0 and 1 per fingerprint, the lowest bit first."""
    return np.unpackbits(prints.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _summed(prints: DataFrame, count: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum of `count` over all fingerprints, a vector of fixed size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += count(batch.column("fingerprint").to_numpy())
        yield split_counts(total)

    return sum_counts(prints.select("fingerprint").mapInArrow(run, "part int, counts binary"), size)


def grouped_bits(together: np.ndarray, n: int) -> np.ndarray:
    """All bits in an order in which correlated ones share a quarter, given how
    many of `n` fingerprints have each pair of bits set."""
    share = together / max(1, n)
    one = share.diagonal()
    spread = np.sqrt(np.maximum(one * (1 - one), 1e-9))
    related = np.abs(share - np.outer(one, one)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    left, order = list(range(BITS)), []
    while left:
        quarter = [max(left, key=lambda b: related[b, left].max())]
        left.remove(quarter[0])
        while len(quarter) < QUARTER:
            quarter.append(max(left, key=lambda b: related[b, quarter].sum()))
            left.remove(quarter[-1])
        order += quarter
    return np.array(order)


def values_of(prints: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The values of the four quarters of every fingerprint (quarter, fingerprint)."""
    packed = np.packbits(bits_of(prints)[:, order], axis=1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u2").T.astype(np.int64)


def near_counts(counts: np.ndarray, distance: int) -> np.ndarray:
    """For each value of a quarter, how many fingerprints have one that differs in
    exactly 0, 1, ... `distance` bits (bits, value)."""
    found = np.zeros((distance + 1, len(counts)), np.int64)
    found[0] = counts
    value = np.arange(len(counts))
    for bit in range(QUARTER):
        found[1:] += found[:-1, value ^ (1 << bit)]
    return found


class Blocks:
    """How bits are dealt into blocks, and what looking up near values costs."""

    def __init__(self, order: np.ndarray, counts: np.ndarray, distance: int, wide: bool):
        self.order, self.distance, self.wide = order, distance, wide
        self.width = 2 * QUARTER if wide else QUARTER
        self.near = np.stack([near_counts(c, distance) for c in counts])
        self.total = max(1, int(counts[0].sum()))
        # The differences to look up, by number of bits.
        self.masks = [np.zeros(1, np.int64)]
        for _ in range(distance):
            more = self.masks[-1][:, None] | (1 << np.arange(self.width))
            self.masks.append(np.setdiff1d(more, np.concatenate(self.masks)))

    def values(self, prints: np.ndarray) -> np.ndarray:
        quarters = values_of(prints, self.order)
        return quarters[::2] << QUARTER | quarters[1::2] if self.wide else quarters

    def costs(self, prints: np.ndarray) -> np.ndarray:
        """Look-ups and expected candidates if a block is granted 0, 1, ... (block, number, fingerprint)."""
        near = np.stack([found[:, v] for found, v in zip(self.near, values_of(prints, self.order))]).astype(float)
        if self.wide:  # the values of a block's two quarters count as independent
            near = np.stack([
                sum(near[::2, i] * near[1::2, bits - i] for i in range(bits + 1)) / self.total for bits in range(self.distance + 1)
            ], 1)
        look_ups = np.array([len(m) for m in self.masks])[:, None]
        return np.concatenate([np.zeros_like(near[:, :1]), np.cumsum(near + look_ups, 1)], 1)

    def granted(self, prints: np.ndarray) -> np.ndarray:
        """The cheapest numbers that add up to `distance` + 1 (block, fingerprint)."""
        first, *others = self.costs(prints)
        best, choices, numbers = first, [], range(self.distance + 2)
        for cost in others:
            ways = np.stack([
                np.stack([best[total - i] + cost[i] if i <= total else np.full(len(prints), np.inf) for i in numbers])
                for total in numbers
            ])
            choices.append(ways.argmin(1))
            best = ways.min(1)
        left, found = np.full(len(prints), self.distance + 1), []
        for choice in reversed(choices):
            found.append(choice[left, np.arange(len(prints))])
            left = left - found[-1]
        return np.stack([left, *reversed(found)])


def plan_blocks(prints: DataFrame, distance: int) -> Blocks:
    """Blocks for a table of distinct fingerprints."""
    n = prints.count()

    def pairs(batch: np.ndarray) -> np.ndarray:
        bits = bits_of(batch).astype(np.float64)
        return (bits.T @ bits).astype(np.int64).ravel()

    order = grouped_bits(_summed(prints, pairs, BITS * BITS).reshape(BITS, BITS), n)
    size, quarters = 1 << QUARTER, BITS // QUARTER

    def values(batch: np.ndarray) -> np.ndarray:
        return np.bincount((values_of(batch, order) + size * np.arange(quarters)[:, None]).ravel(), minlength=size * quarters)

    return Blocks(order, _summed(prints, values, size * quarters).reshape(quarters, size), distance, n > WIDE_FROM)


def look_ups(prints: DataFrame, blocks: Blocks) -> DataFrame:
    """(block, value, fingerprint, docs, has, wants): the values that a fingerprint
    has in each block, and those that it wants to be compared with."""
    shared = prints.sparkSession.sparkContext.broadcast(blocks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = shared.value
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                own, docs = (batch.column(c).to_numpy() for c in ("fingerprint", "docs"))
                for block, (value, number) in enumerate(zip(plan.values(own), plan.granted(own))):
                    for bits, masks in enumerate(plan.masks):
                        wants = number > bits
                        rows = np.arange(len(own)) if bits == 0 else np.flatnonzero(wants)
                        row = np.repeat(rows, len(masks))
                        yield pa.RecordBatch.from_pydict({
                            "block": pa.array(np.full(len(row), block, np.int32)),
                            "value": pa.array((value[rows][:, None] ^ masks).ravel()),
                            "fingerprint": pa.array(own[row]), "docs": pa.array(docs[row]),
                            "has": pa.array(np.full(len(row), bits == 0)), "wants": pa.array(wants[row]),
                        })

    return prints.select("fingerprint", "docs").mapInArrow(
        run, "block int, value bigint, fingerprint bigint, docs bigint, has boolean, wants boolean"
    )


def _near(a: str | Column, b: str | Column, distance: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= distance


def linked_groups(prints: DataFrame, distance: int = 3) -> DataFrame:
    """(node, component) for every fingerprint that is linked to a smaller one, given
    distinct fingerprints and how many `docs` have each. Links lead from the node
    to its component, the smallest fingerprint."""
    rows = stored(look_ups(prints, plan_blocks(prints, distance)), "simhash-look-ups")
    key = ["block", "value"]
    links, group = None, None
    for _ in range(LEADER_TURNS):
        # Of the fingerprints that have a value and no group yet, the most frequent one leads.
        known = rows
        if group is not None:
            members = group.select("node").unionByName(group.select(F.col("component").alias("node")).distinct())
            known = rows.join(members, rows.fingerprint == members.node, "left_anti")
        leader = (
            known.groupBy(*key)
            .agg(F.max(F.when(F.col("has"), F.struct("docs", "fingerprint")))["fingerprint"].alias("leader"), F.count("*").alias("n"))
            .where("n > 1 and leader is not null").drop("n").hint("rebalance")
        )
        found = (
            rows.where("wants").join(leader, key).where((F.col("fingerprint") != F.col("leader")) & _near("fingerprint", "leader", distance))
            .select(F.least("fingerprint", "leader").alias("a"), F.greatest("fingerprint", "leader").alias("b")).distinct()
        )
        links = stored(found if links is None else links.unionByName(found), "simhash-links")
        group = connected_components(links)
    grouped = rows.join(group, rows.fingerprint == group.node, "left").select(
        *key, "fingerprint", "has", "wants", F.coalesce("component", "fingerprint").alias("component")
    )
    main = (
        grouped.groupBy(*key)
        .agg(
            F.max(F.when(F.col("has"), F.col("component"))).alias("main"), F.max("wants").alias("wanted"),
            F.min("component").alias("low"), F.max("component").alias("high"),
        )
        .where("main is not null and wanted and low < high").select(*key, "main").hint("rebalance")
    )
    mixed = stored(grouped.join(main, key), "simhash-mixed")
    has, wants = (
        mixed.where(c).select(*key, F.col("fingerprint").alias(c), F.col("component").alias(f"{c}_component"), (F.col("component") == F.col("main")).alias(f"{c}_main"))
        for c in ("has", "wants")
    )
    apart = (F.col("has_component") != F.col("wants_component")) & _near("has", "wants", distance)
    between = has.where("not has_main").join(wants, key).where(apart).unionByName(
        has.where("has_main").join(wants.where("not wants_main"), key).where(apart)
    )
    return connected_components(links.unionByName(between.select(F.col("has").alias("a"), F.col("wants").alias("b")).distinct()))


def simhash_groups(docs: DataFrame, n: int = 3, distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id): the fingerprint in hexadecimal digits, and the
    smallest id among the documents that links lead to, itself included."""
    found = stored(fingerprints(docs, n), "simhash-fingerprints")
    prints = stored(
        found.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("docs")), "simhash-distinct"
    )
    group = linked_groups(prints, distance)
    prints = prints.join(group, prints.fingerprint == group.node, "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = prints.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(prints.join(least, "component").select("fingerprint", "component_id"), "simhash-components")
    return found.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
