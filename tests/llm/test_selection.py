"""Vector codes, importance resampling and SimHash groups against plain Python
versions, on small made-up tables with nulls, ties and repeated values."""

import math
import random

import numpy as np
import pytest

from feedlens.llm import resampling, simhash, vector_codes
from tests.llm import brute

VECTORS = "vec_id bigint, embedding array<float>, label int, of int, code string"  # with columns whose names clash
DOCS = "doc_id bigint, text string, score int, tie int, fingerprint int, component string"


def results(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def vectors(rng, n, width=16):
    centres = rng.normal(size=(5, width))
    return [(i, np.float32(centres[i % 5] + rng.normal(size=width) / 4).tolist(), i % 3 or None) for i in range(n)]


def test_vector_codes(spark):
    rng = np.random.default_rng(3)
    rows = vectors(rng, 300)
    rows += [(300 + i, rows[7][1], 9) for i in range(40)]  # copies
    rows += [(400, None, 1), (401, [None, *rows[0][1][1:]], 1), (402, [math.nan] * 16, 1), (403, [math.inf] * 16, 1), (404, [0.0] * 16, None)]
    rng.shuffle(rows)
    rows = [(int(i), v, label) for i, v, label in rows]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], VECTORS).repartition(5)
    assert results(vector_codes.compress_vectors(table)) == brute.vector_codes(rows)
    few = [r for r in rows if r[0] < 5]
    assert results(vector_codes.compress_vectors(table.where("vec_id < 5"))) == brute.vector_codes(few)


def test_orchard_search_finds_the_nearest_entry():
    rng = np.random.default_rng(4)
    entries = rng.integers(-20, 20, (3, 40, 2))  # small numbers, so many are equally near
    wanted = rng.integers(-25, 25, (2000, 3, 2))
    best, distance = vector_codes.Codebooks(entries).nearest(wanted)
    every = ((wanted[:, :, None] - entries) ** 2).sum(-1)
    assert (best == every.argmin(2)).all() and (distance == every.min(2)).all()


def test_odd_vectors(spark):
    rows = [(1, [1e30, -1e30, 1.0]), (1, [1e30, -1e30, 1.0]), (None, [1.0]), (2, [])]
    table = spark.createDataFrame([(*r, None, 1, "x") for r in rows], VECTORS)
    found = vector_codes.compress_vectors(table).collect()
    assert len(found) == 4 and all(r["error"] == 0 for r in found)
    assert vector_codes.compress_vectors(table.limit(0)).count() == 0


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(200)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    base = prose(150).split()
    rows = [None, "", " \n", "one", "One", "two words", "A B c", "a b C", prose(3000)]
    rows += [prose(rng.randint(1, 80)) for _ in range(150)]
    for i in range(0, 150, 2):  # near copies, one word apart
        rows.append(" ".join(base[:i] + ["changed"] + base[i + 1 :]))
    return list(enumerate(rows, 10))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 1, 2, 3, "x") for i, t in texts], DOCS).repartition(4)


def test_resampling(spark, docs, texts):
    items = [(1, texts[20][1]), (2, texts[21][1]), (3, None), (4, "")]
    target = spark.createDataFrame(items, "item_id int, text string")
    for percent in (25, 100):
        assert results(resampling.resample(docs, target, percent)) == brute.resampled(texts, items, percent)
    assert {r["rank"] for r in resampling.resample(docs, target, min_words=10**6).collect()} == {None}
    assert resampling.resample(docs.limit(0), target.limit(0)).count() == 0


def test_resampling_repeated_rows(spark, texts):
    text = "word " * 30
    table = spark.createDataFrame([(5, text)] * 40 + [(None, text)] * 40 + [(6, text)] * 20, "doc_id bigint, text string")
    found = resampling.resample(table, table, 50).collect()
    assert len(found) == 100 and sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 51))


def test_any_key_is_found(spark):
    rng = random.Random(7)
    keys = [(rng.randint(-20, 20), rng.randint(0, 30)) for _ in range(400)]
    table = spark.createDataFrame(keys, "score bigint, tie bigint")
    ordered = sorted(keys, key=lambda x: (-x[0], x[1]))
    for k in (1, 2, 57, 399, 400):
        assert resampling.key_at(table, k) == ordered[k - 1]


@pytest.mark.parametrize("wide_from", [simhash.WIDE_FROM, 10])
def test_simhash_groups(docs, texts, monkeypatch, wide_from):
    monkeypatch.setattr(simhash, "WIDE_FROM", wide_from)
    want = brute.simhash_components(texts)
    assert len({c for _, c in want.values()}) < len({f for f, _ in want.values()})  # some groups have several fingerprints
    assert results(simhash.simhash_groups(docs)) == want


def test_simhash_long_texts_and_missing_ids(spark, texts, monkeypatch):
    long = texts[8][1].encode()
    whole = simhash.fingerprint(long, 3)
    monkeypatch.setattr(simhash, "NGRAMS_AT_ONCE", 100)
    assert simhash.fingerprint(long, 3) == whole
    table = spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "other"), (None, "alone here"), (3, None)], "doc_id bigint, text string")
    found = sorted((r["component_id"] or 0, r["doc_id"] or 0) for r in simhash.simhash_groups(table).collect())
    assert found == [(0, 0), (3, 3), (4, 0), (4, 4), (4, 4)]
    assert simhash.simhash_groups(table.limit(0)).count() == 0


def test_every_near_fingerprint_is_looked_up(spark):
    rng = np.random.default_rng(8)
    centre = rng.integers(0, 2**64, 30, np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, k, replace=False)) for k in (0, 1, 2, 3, 3, 4, 5) for _ in range(10)]
    values = np.unique(centre[:, None] ^ np.array(flips, np.uint64))
    table = spark.createDataFrame([(p, 1) for p in values.view(np.int64).tolist()], "fingerprint bigint, docs bigint")
    group = {r["node"]: r["component"] for r in simhash.linked_groups(table).collect()}
    found = [group.get(p, p) for p in values.view(np.int64).tolist()]
    near = np.bitwise_count(values[:, None] ^ values) <= 3
    assert all(found[i] == found[j] for i, j in np.argwhere(near).tolist())
    assert 30 <= len(set(found)) < len(values) / 3
