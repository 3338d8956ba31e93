"""The corpus operators against plain Python versions, on small made-up tables
that hold nulls, empty texts, copies, shared lines and shared passages."""

import random

import pytest

from feedlens.llm import (
    decontamination, jaccard_join, line_dedup, passage_dedup, quality, secret_scan, url_filter, warc,
)
from tests.llm import brute

DOCS = "doc_id bigint, text string, row string, trigger int, size int"  # with columns whose names clash
random.seed(5)
VOCABULARY = ["".join(random.choices("abcdeé", k=random.randint(1, 7))) for _ in range(300)]


def prose(n):
    return " ".join(random.choices(VOCABULARY, k=n))


@pytest.fixture(scope="module")
def texts():
    line, passage = "Shared line of text, " + prose(4), prose(30)
    own = [prose(random.randint(1, 120)) for _ in range(60)]
    near = own[3].split() + prose(60).split()
    rows = [None, "", " ", "\n\n", "one", "a b c", "a b c", prose(4000), "É " * 30 + "\0", line.upper() + "\n" + line]
    rows += own + own[:7] + [f"{a}\n {line}\t\n{b}" for a, b in zip(own[::5], own[1::5])]
    rows += [f"{a} {passage} {b}" for a, b in zip(own[::7], own[2::7])]
    rows += [" ".join(near[:i] + ["changed"] + near[i + 1 :]) for i in range(0, 60, 4)]
    return list(enumerate(rows, 10))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in texts], DOCS).repartition(3)


def results(df, n):
    return {r[0]: tuple(r)[1 : 1 + n] for r in df.collect()}


def test_lines(docs, texts):
    assert results(line_dedup.line_dedup_report(docs), 3) == brute.line_dedup(texts)
    kept = {r["doc_id"]: r["text"] for r in line_dedup.drop_common_lines(docs).collect()}
    assert {d: brute.sha256(t or "") for d, t in kept.items()} == {d: x[2] for d, x in brute.line_dedup(texts).items()}


def test_similar_groups(docs, texts):
    want = brute.jaccard_components(texts)
    assert results(jaccard_join.similar_groups(docs), 2) == want
    kept = {r["doc_id"] for r in jaccard_join.keep_one_per_group(docs).collect()}
    assert kept == {component for _, component in want.values()}


def test_repeated_passages(docs, texts):
    assert results(passage_dedup.repeats_report(docs), 4) == brute.repeated_bytes(texts)


def test_documents_without_an_id_keep_their_passages(spark):
    text = prose(40)
    table = spark.createDataFrame([(1, text), (2, text), (None, text), (None, None)], "doc_id bigint, text string")
    found = {(r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"]) for r in passage_dedup.repeats_report(table).collect()}
    size = len(text.encode())
    assert found == {(1, size, 0, 0), (2, size, size, 1), (None, size, 0, 0), (None, 0, 0, 0)}


def test_passages_around_a_very_common_phrase(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(passage_dedup, "LARGE_GROUP", 2)
    assert results(passage_dedup.repeats_report(docs), 4) == brute.repeated_bytes(texts)
    # Made-up texts that share 40 bytes and nothing around them.
    rng = random.Random(11)
    phrase = "".join(rng.choices("ghijklmnop", k=40))
    around = lambda: "".join(rng.choices("abcdefqrstuvwxyz", k=60))
    monkeypatch.setattr(passage_dedup, "LARGE_GROUP", 50)
    for n_docs in (300, 3):
        rows = [(i, "".join(around() + phrase + around() for _ in range(300 // n_docs)).encode()) for i in range(n_docs)]
        table = spark.createDataFrame(rows, "doc_id bigint, text binary")
        parse = passage_dedup.phrases(table, passage_dedup.shared_triggers(table, 50), 50)
        sizes = [r["count"] for r in parse.groupBy("trigger").count().collect()]
        assert sum(sizes) > 300 and max(sizes) <= passage_dedup.LARGE_GROUP


@pytest.mark.parametrize("block_bytes", [8_000_000, 300])
def test_benchmark_passages(spark, docs, texts, block_bytes):
    long = [t for _, t in texts if t and len(t.split()) > 40]
    items = [(1, " ".join(long[0].split()[5:25])), (2, "a b c"), (3, None), (4, "?"), (4, " ".join(long[1].split()[:10])), (5, prose(50))]
    table = spark.createDataFrame(items, "item_id int, text string")
    want = brute.contamination(texts, items)
    assert any(x[1] for x in want.values())
    marked = decontamination.mark_contamination(docs, "doc_id", table, block_bytes=block_bytes)
    assert {r["doc_id"]: (r["n_words"], r["n_hit"]) for r in marked.collect()} == {d: x[:2] for d, x in want.items()}
    assert results(decontamination.contamination_report(docs, table), 5) == want
    clean = decontamination.remove_contamination(docs, table, max_coverage=1.0)
    assert clean.columns == docs.columns
    left = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert all(left[d] == t for d, t in texts if not want[d][1])
    assert all(len((left[d] or "").split()) < len(t.split()) for d, t in texts if want[d][1])


def test_fixed_quality_rules(spark, docs, texts):
    labels = spark.createDataFrame([(i, 1) for i, _ in texts[::3]], "doc_id bigint, quality int")
    assert results(quality.judge_quality(docs, labels), 6) == brute.text_base(texts)


def test_secrets(spark):
    # Made-up credentials for the test.
    texts = [
        (1, "token: token: abcdefgh password='hunter22' Secret = abc"), (2, None), (3, ""),
        (4, "é AKIA" + "B2" * 9 + " and " + "0af3" * 8), (5, "api_key=" + "deadbeef" * 4 + " apikey : x"),
        (6, "key Zk3vQ9xT7bLm2RpW8sYd4HfA and internationalization_of_words"),
        (7, "".join(f"é{'.' * (i % 5)} token={i:06} {i:028x}\n" for i in range(3 * secret_scan.BLOCK + 1))),
    ]
    table = spark.createDataFrame(texts, "doc_id bigint, text string")
    letters = "aaabcdeeeefghiiijklmnooopqrssttuvwxyz"
    ordinary = [(i, " ".join("".join(random.choices(letters, k=12)) for _ in range(50))) for i in range(20)]
    words = spark.createDataFrame(ordinary, "doc_id bigint, text string")
    ratios = secret_scan.train_ratios(secret_scan.labelled_samples(words))
    found = secret_scan.scan_secrets(table, ratios, 0.8).collect()
    assert {r["doc_id"]: [(s["start"], s["end"]) for s in r["random"]] for r in found if r["random"] and r["doc_id"] < 7} == {6: [(4, 28)]}
    assert results(secret_scan.secrets_report(table), 4) == brute.base_secrets(texts)


def test_archives(spark):
    pages = [(1, "a" * 10), (2, None), (3, ""), (4, "a" * 10), (5, "é\r\n\r\nWARC/1.1\r\n" * 9000), (6, "é\r\n\r\nWARC/1.1\r\n" * 9000), (7, "b" * 200_000)]
    table = spark.createDataFrame(pages, "page_id bigint, html string")
    assert results(warc.archive_round_trip(table), 4) == brute.archive(pages)
    assert results(warc.archive_round_trip(table, 100), 4) == brute.archive(pages, 100)


@pytest.mark.parametrize("block", [url_filter.BLOCK_RULES, 3, 1])
def test_urls(spark, monkeypatch, block):
    monkeypatch.setattr(url_filter, "BLOCK_RULES", block)
    urls = [
        "http://example.net/en/1", "http://a.EXAMPLE.net/de/", "http://badexample.net", "x://net/", "http://org/fr/x?y", "nothing", None, "",
        "http://example.com/de/?://x", "http://cheap-pills.test/", "http://spamming.test/", "ftp://b.org/fr", "http://example.com/de#x",
    ]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    want = brute.url_rules(enumerate(urls))
    got = results(url_filter.judge_urls(table), 4)
    assert {k: v[:3] for k, v in got.items()} == {k: v[:3] for k, v in want.items()}
    assert all(got[k][3] == v[3] for k, v in want.items() if v[3])
    assert got[9][3] == "block" and got[10][3] == "allow"


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    items = spark.createDataFrame([], "item_id int, text string")
    pages = spark.createDataFrame([], "page_id bigint, html string, url string")
    for df in (
        line_dedup.line_dedup_report(none), jaccard_join.similar_groups(none), passage_dedup.repeats_report(none),
        decontamination.contamination_report(none, items), quality.judge_quality(none, labels),
        secret_scan.secrets_report(none), warc.archive_round_trip(pages), url_filter.judge_urls(pages),
    ):
        assert df.count() == 0
