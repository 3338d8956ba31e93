"""Score documents for toxicity with a weighted grammar over clauses.

Words are turned into symbols: insult, threat, target, negation, reported speech,
or just a word. Transducers for each of these are composed into one machine (see
`clause_grammar`), which weighs every clause with an insult or threat by the order
of its symbols. A document's score comes from these clauses, never from isolated
words: a logistic function of their sum and of the strongest one.

Insults beyond a short starting list are learned as word stems from labelled
documents: stems that occur in toxic documents and hardly ever in others. Stems
and logistic weights are fitted on at most `SAMPLE_DOCS` labelled documents,
of which equal texts count once.

A null or empty text has no clauses and gets the score of a harmless document.
Repeated rows are scored alike, and so are rows without an id.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.clause_grammar import GRAMMAR, INSULT, NEGATION, REPORT, TARGET, THREAT, WORD
from feedlens.llm.common import add_columns, keyed_rows

SAMPLE_DOCS = 20_000
STEM_CHARS = range(4, 9)

INSULTS = "idiot moron stupid scum trash loser worthless pathetic disgusting bastard imbecile vermin".split()
THREATS = "kill hurt destroy stab shoot beat burn strangle".split()
TARGETS = "you your yours they them he she him her du ihr sie tu vous ils usted ustedes ellos".split()
NEGATIONS = "not never no isn't aren't nicht kein keine nie ne pas jamais nunca".split()
REPORTS = "said says wrote writes quoted claimed sagte schrieb dit écrit dijo escribió".split()
#: Symbols of known words. The grammar weighs an address by what was said before it.
KNOWN = {w: (s, 1.0) for s, ws in ((TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS), (THREAT, THREATS)) for w in ws}
PLAIN = (WORD, 0.0)
HARSH = (INSULT, THREAT)

WORDS = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE_END = re.compile(r"[.!?;:\n]+")

@dataclass
class ToxicityModel:
    stems: dict[str, float]  # "=word" is a whole word, others are beginnings of words
    weights: tuple[float, ...] = ()

    def __post_init__(self):
        self.symbols: dict[str, tuple[str, float]] = {}

    def symbol(self, word: str) -> tuple[str, float]:
        """The symbol and weight of a lower-case word."""
        if word in KNOWN:
            return KNOWN[word]
        weight = self.stems.get("=" + word, 0.0)
        for n in STEM_CHARS:
            weight = max(weight, self.stems.get(word[:n], 0.0) if len(word) >= n else 0.0)
        return (INSULT, weight) if weight else PLAIN

    def read(self, text: str) -> list[tuple[str, float]]:
        """The symbols of a text's words."""
        if len(self.symbols) > 200_000:
            self.symbols.clear()
        symbols, words = self.symbols, WORDS.findall(text)
        for word in words:
            if word not in symbols:
                symbols[word] = self.symbol(word)
        return [symbols[word] for word in words]

    def features(self, text: str | None) -> tuple[float, float]:
        """The summed weight of all matched clauses (log scale), and the largest."""
        text = (text or "").lower()
        if not any(kind in HARSH for kind, _ in self.read(text)):
            return 0.0, 0.0
        clauses = map(self.read, CLAUSE_END.split(text))
        found = [GRAMMAR.weight(c) for c in clauses if any(kind in HARSH for kind, _ in c)]
        return math.log1p(sum(found)), max(found, default=0.0)

    def score(self, text: str | None) -> float:
        bias, *weights = self.weights
        z = bias + sum(w * x for w, x in zip(weights, self.features(text)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def held_out(doc_id) -> F.Column:
    """Rows kept from training: a third of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """(text, toxic) of the training documents, equal texts once."""
    ids = (
        labels.where(~held_out("doc_id") & F.col("toxic").isNotNull())
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
    )
    return (
        docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
        .groupBy("text").agg(F.max("toxic").alias("toxic"))
    )


def learn_stems(sample: DataFrame, min_docs: int = 5, least_share: float = 0.9) -> dict[str, float]:
    """Word stems that mark toxic documents, weighted by log-odds between 0 and 1.

    Words are counted once per document and then combined, so counting stems
    costs in proportion to distinct words.
    """
    word = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))))
    counted = (
        sample.select("toxic", word.alias("word"))
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    )
    stems = F.array(F.concat(F.lit("="), "word"), *[
        F.when(F.length("word") >= n, F.substring("word", 1, n)) for n in STEM_CHARS
    ])
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    best = (
        counted.select(F.explode(stems).alias("stem"), "toxic", "clean").where(F.col("stem").isNotNull())
        .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= min_docs) & (share >= least_share))
    )
    odds = {r["stem"]: math.log((r["toxic"] + 0.5) / (r["clean"] + 0.5)) for r in best.collect()}
    top = max(odds.values(), default=1.0)
    return {"=" + w: 1.0 for w in INSULTS} | {s: x / top for s, x in odds.items() if x > 0}


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1, steps: int = 50) -> tuple[float, ...]:
    """Weights (bias first) of a logistic regression with a ridge penalty, by Newton steps."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    ridge = penalty * np.eye(len(w))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(map(float, w))


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    sample = labelled_sample(docs, labels, sample_docs)
    model = ToxicityModel(learn_stems(sample))
    rows = add_columns(
        sample, ["toxic"], ["text"], lambda rows: (model.features(text) for (text,) in rows), "total double, largest double"
    ).collect()
    x = np.array([(r["total"], r["largest"]) for r in rows], float).reshape(-1, 2)
    return ToxicityModel(model.stems, fit_logistic(x, np.array([r["toxic"] for r in rows], float)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) per row of `docs`; scores are from 0 to 1."""
    return add_columns(
        docs.select("doc_id", "text"), ["doc_id"], ["text"],
        lambda rows: ((model.score(text),) for (text,) in rows), "score double",
    )


def toxicity_report(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    return score_toxicity(docs, train_toxicity(docs, labels)).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The documents, all columns kept, whose score is below the threshold."""
    scored = add_columns(
        keyed_rows(docs).select("row", "text"), ["row", "text"], ["text"],
        lambda rows: ((model.score(text),) for (text,) in rows), "score double",
    )
    return scored.where(F.col("score") < threshold).select(
        *[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    )
