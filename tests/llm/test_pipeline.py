"""The whole corpus pipeline on small made-up tables."""

import random

import corpus_pipeline


def tables(spark, folder, docs):
    columns = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, score int"
    spark.createDataFrame([(i, t, "en", None, len(t or ""), "x", 1) for i, t in docs], columns).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int("zorkel" in (t or ""))) for i, t in docs if i is not None]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, BENCHMARK), (2, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")


BENCHMARK = "which of these twelve invented words comes right after the one before it"


def test_documents_become_tokens(spark, scratch):
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(500)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    # "zorkel" is an insult that only the labels reveal.
    docs = [(i, f"{prose(20)} zorkel {prose(5)} zorkel {prose(5)}. A zorkel {prose(3)}." if i % 4 == 0 else prose(60)) for i in range(120)]
    near, line = prose(80), "a line that two documents share"
    docs += [(200, near), (201, near + " changed"), (202, near), (203, f"{prose(40)}\n{line}"), (204, f"{prose(40)}\n{line}")]
    docs += [(205, f"{prose(30)} {BENCHMARK} {prose(30)}"), (206, None), (207, ""), (None, prose(30))]
    tables(spark, scratch, docs)
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch).collect()}
    clean = {i for i, t in docs if "zorkel" not in (t or "")} - {201}
    assert found.keys() == clean
    assert all(r["lossless"] for r in found.values())
    # The only line of 202 is one that 200 has, so nothing is left of it.
    assert {i for i, r in found.items() if r["n_tokens"] == 0} == {202, 206, 207}
    assert found[205]["n_tokens"] < found[200]["n_tokens"]


def test_empty_tables(spark, scratch):
    tables(spark, scratch, [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
