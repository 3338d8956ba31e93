"""Subword encoding by exact round trips and against the model's own encoder;
toxicity and quality by accuracy on documents that training never saw."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from feedlens.llm import clause_grammar, quality, subword, toxicity
from feedlens.llm.jobs import model_file

# Made-up texts for the test: marks, odd spaces, bytes without a piece.
TEXTS = [None, "", " ", "a", "  two  spaces \n\n new line\t\ttab", "▁ mark ▁▁ inside", "naïve 漢字 🙂 \0 \u2028 x", "word " * 500, "x" * 5000, "It's (fine), isn't it?"]


def test_round_trip_and_dropout(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")
    for dropout in (0.0, 0.3, 1.0):
        encoded = subword.encode_documents(docs, model_file(), dropout, seed=3)
        assert all(r["lossless"] and r["n_tokens"] == len(r["tokens"]) for r in encoded.collect())
        back = subword.decode_tokens(encoded, model_file())
        assert {r["doc_id"]: r["text"] for r in back.collect()} == {i: t or "" for i, t in enumerate(TEXTS)}


def tokens(encoder: subword.SubwordEncoder, text: str) -> list[int]:
    return encoder.encode([text])[0].tolist()


def test_seeds_vary_and_no_dropout_is_the_model(spark):
    import sentencepiece

    vocabulary = subword.load_vocabulary(model_file())
    model = sentencepiece.SentencePieceProcessor(model_file=model_file())
    plain = subword.SubwordEncoder(vocabulary)
    for text in ("The quick brown fox, jumping over fences.", "internationalization of words", "Größe élève"):
        assert tokens(plain, text) == model.encode(text)
        ways = {tuple(tokens(subword.SubwordEncoder(vocabulary, 0.3, seed), text)) for seed in range(10)}
        assert len(ways) > 5
        assert tokens(subword.SubwordEncoder(vocabulary, 0.3, 1), text) == tokens(subword.SubwordEncoder(vocabulary, 0.3, 1), text)


def test_units_merge_alike_alone_and_side_by_side():
    vocabulary = subword.load_vocabulary(model_file())
    random.seed(4)
    units = {"".join(random.choices("abcdeinrst,漢🙂 ", k=random.randint(1, subword.SHORT_CHARS))) for _ in range(2000)}
    keys = np.arange(4 * len(units), dtype=np.uint64)
    for dropout in (0.0, 0.2, 1.0):
        merged = subword.MergedUnits(vocabulary, dropout)
        found, sizes = merged.segment(list(units) * 4, keys)
        assert merged.known.keys() == units
        cuts = np.cumsum(sizes)[:-1]
        assert all(t.tolist() == merged.merge(u, keys[i : i + 1]) for i, (u, t) in enumerate(zip(list(units) * 4, np.split(found, cuts))))


def test_every_occurrence_is_segmented_by_itself():
    vocabulary = subword.load_vocabulary(model_file())
    encoder = subword.SubwordEncoder(vocabulary, 0.1)
    found, _ = encoder.merged.segment([" a"] * 5000, np.arange(5000, dtype=np.uint64))  # two parts with one merge
    assert 400 < len(found) - 5000 < 600
    line = "segmentation " * 300
    one, other = encoder.encode([line, line], [1, 2])
    assert one.tolist() != other.tolist()
    assert one.tolist() == encoder.encode([line], [1])[0].tolist()
    lengths = {len(t) for t in encoder.encode(["segmentation"] * 300, range(300))}
    assert len(lengths) > 4


def test_toxicity_on_held_out_documents(spark):
    random.seed(2)
    words = ["".join(random.choices("abcdefgh", k=6)) for _ in range(400)]
    insults = [f"zork{x}" for x in ("el", "ish", "an", "ot")]  # made-up insults that only labels reveal
    rows = []
    for i in range(600):
        text = random.choices(words, k=40)
        if i % 5 == 0:
            for _ in range(3):
                text.insert(random.randrange(40), random.choice(insults))
        rows.append((i, " ".join(text) + ".", int(i % 5 == 0)))
    rows += [(600, None, 0), (601, "", 0)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    found = toxicity.toxicity_report(table.select("doc_id", "text"), table.select("doc_id", "toxic")).collect()
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 for r in found)
    truth = {i: t for i, _, t in rows}
    unseen = [r for r in found if r["held_out"]]
    assert unseen and sum(r["predicted"] == truth[r["doc_id"]] for r in unseen) > 0.97 * len(unseen)


def test_surroundings_change_a_clause():
    model = toxicity.ToxicityModel({"=idiot": 1.0})
    weight = lambda text: model.features(text)[1]
    assert weight("you idiot") > weight("an idiot") > weight("he was no idiot") > weight("fine") == weight("idiot") == 0
    assert weight("not you, idiot") > weight("you are not an idiot")
    assert weight("idiot, you said") > weight("they said idiot") > 0
    assert weight("I will hurt you") > 0 == weight("it can hurt") == weight("I will not hurt you")


def test_composed_grammar_equals_its_parts_in_turn():
    def in_turn(clause):
        states, total = [part.start for part in clause_grammar.PARTS], 0.0
        for symbol, own in clause:
            for i, part in enumerate(clause_grammar.PARTS):
                states[i], symbol, factor = part.step(states[i], symbol)
                own *= factor
            total += own
        for part, state in zip(clause_grammar.PARTS, states):
            total *= part.ends.get(state, 1.0)
        return total

    weights = {s: 0.0 if s == "word" else 1.0 for s in clause_grammar.SYMBOLS}
    found = set()
    for n in range(6):
        for symbols in itertools.product(weights.items(), repeat=n):
            assert abs(clause_grammar.GRAMMAR.weight(symbols) - in_turn(symbols)) < 1e-12
            found.add(round(in_turn(symbols), 6))
    assert len(found) > 20


def test_every_learned_stem_is_kept(spark):
    rng = random.Random(9)
    slurs = ["".join(rng.choices("bcdfghjkl", k=9)) for _ in range(1500)]  # made-up insults
    rows = [(" ".join(slurs), 1)] * 6 + [("plain words of no interest", 0)]
    learned = toxicity.learn_stems(spark.createDataFrame(rows, "text string, toxic int"))
    assert len(learned) > 5000 and all("=" + s in learned for s in slurs)


def test_toxic_documents_go(spark):
    # Made-up documents for the test.
    rows = [(1, "You are an idiot and a moron, you idiot.", 5, "a"), (2, "A quiet day.", 6, "b"), (None, None, None, None), (4, "", 7, "c")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score int, row string")
    model = toxicity.ToxicityModel({"=idiot": 1.0, "=moron": 1.0}, (-3.0, 3.0, 1.0))
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == rows[1:]
    assert toxicity.drop_toxic(docs.limit(0), model).count() == 0


def test_quality_of_texts_without_a_label(spark):
    rng = random.Random(8)
    # Made-up words: prose repeats common ones, junk is drawn evenly from others.
    prose, junk = [f"p{i}" for i in range(300)], [f"j{i}" for i in range(3000)]
    text = lambda words: " ".join(words[int(len(words) * rng.random() ** 2)] for _ in range(rng.randint(60, 200)))
    docs = [(i, text(junk if i % 4 == 0 else prose)) for i in range(800)]
    labels = [(i, int(i % 4 > 0)) for i in range(400)] + [(5, 1), (None, 1)]
    table = spark.createDataFrame(docs, "doc_id bigint, text string")
    found = quality.judge_quality(table, spark.createDataFrame(labels, "doc_id bigint, quality int")).where("doc_id >= 400 and not base_failed").collect()
    assert len(found) > 390 and all(r["kept"] == (r["doc_id"] % 4 > 0) for r in found)
    unlabelled = quality.judge_quality(table, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert unlabelled.where("kept = base_failed").count() == 0


def test_quality_learns_from_every_trusted_document(spark):
    # Made-up texts: the last tenth of 22,000 trusted documents, by hash, shares no word with the others.
    ids = [r["id"] for r in spark.range(22_000).orderBy(F.xxhash64("id")).collect()]
    text = lambda letter: " ".join(f"{letter}{i}" for i in range(60))
    docs = spark.createDataFrame([(n, text("a" if k < 20_000 else "b")) for k, n in enumerate(ids)], "doc_id bigint, text string")
    found = quality.judge_quality(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    assert found.where("kept").count() == 22_000


def test_buckets_grow_with_the_corpus():
    bits = [quality.bucket_bits(4**k) for k in range(26)]
    assert bits[0] == 12 and bits[-1] == 24 and all(b - a in (0, 1) for a, b in zip(bits, bits[1:]))
    assert quality.bucket_bits(10**8) < quality.bucket_bits(10**9)
