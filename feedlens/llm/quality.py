"""Judge document quality by fixed rules and by resemblance to trusted text.

Words and pairs of words are hashed into buckets. Two multinomials over the
buckets are estimated: one from trusted documents, one from the whole corpus. A
document's score is the mean log-likelihood ratio of its n-grams, so its length
does not matter; documents at or above a threshold are kept.

The number of buckets grows with the corpus, and scores change with it, so the
threshold is measured: one half of the trusted documents is scored by a model of
the other half, and all but a share of `lost` of these must pass. The outcome
depends on nothing but the texts and the labels.

Every document labelled as good is trusted text, in the model as in the threshold;
the corpus counts cover every document. Counts travel as vectors, summed by bucket
range.

Null and empty texts have no words, fail the fixed rules and score 0. Repeated
rows are counted and judged each by itself. Without trusted documents only the fixed
rules decide.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.bucket_counts import count_buckets
from feedlens.llm.common import add_columns, stored
from feedlens.llm.jaccard_join import likely_among
from feedlens.llm.shingles import run_hashes, word_hashes

#: The least and greatest number of buckets, as powers of 2: a vector of 2^24 counts takes 128 MB.
BUCKET_BITS = range(12, 25)
SPACES = b" \t\n\x0b\x0c\r"
FOLLOWING_BYTES = bytes(range(0x80, 0xC0))  # of a UTF-8 character, after its first


def bucket_bits(n_bytes: int) -> int:
    """The number of buckets for a corpus, as a power of 2: four times the text, twice the buckets."""
    return min(max(n_bytes.bit_length() // 2 + 4, BUCKET_BITS[0]), BUCKET_BITS[-1])


def buckets(text: bytes, bits: int) -> np.ndarray:
    """The bucket of every word and every pair of neighbouring words."""
    words = word_hashes(text)
    return (np.concatenate([words, run_hashes(words, 2)]) >> np.uint64(64 - bits)).astype(np.int64)


def trusted_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, half): all texts labelled as good, dealt into halves 0 and 1."""
    good = labels.where(F.col("quality") == 1).select(F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("good"))
    half = F.pmod(F.xxhash64("good"), F.lit(2)).cast("int").alias("half")
    # Only texts that are likely on the list are shuffled to meet it, however long it is.
    likely = likely_among(docs.select("doc_id", "text"), good, "good")
    return likely.join(good.distinct().hint("merge"), "good").select(F.col("text_good").cast("binary").alias("text"), half)


def log_ratios(trusted: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    share = lambda n: np.log((n + 1) / (n.sum() + len(n)))
    return share(trusted) - share(corpus)


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines, and words in repeated runs of three."""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip(SPACES)]
    runs = list(zip(words, words[1:], words[2:]))
    n_repeat = 0
    if len(set(runs)) < len(runs):
        first: dict[tuple, int] = {}
        inside = bytearray(len(words))
        for i, run in enumerate(runs):
            if (at := first.setdefault(run, i)) != i:
                inside[i : i + 3] = inside[at : at + 3] = b"\1\1\1"
        n_repeat = sum(inside)
    return (
        len(words), len(text.translate(None, SPACES + FOLLOWING_BYTES)),
        len(text) - len(text.translate(None, b"#*$%&|<>")), len(lines) - len(set(lines)), n_repeat,
    )


def fails_rules(n_words: int, n_repeat: int) -> bool:
    return n_words < 50 or 100 * n_repeat > 50 * n_words


def mean_ratio(text: bytes, ratios: np.ndarray) -> float:
    found = buckets(text, len(ratios).bit_length() - 1)
    return float(ratios[found].mean()) if len(found) else 0.0


def passing_score(trusted: DataFrame, halves: list[np.ndarray], corpus: np.ndarray, lost: float) -> float:
    """The score that all but a share of `lost` of the trusted documents reach
    with a model of the half that they are not in."""
    models = trusted.sparkSession.sparkContext.broadcast([log_ratios(h, corpus).astype(np.float32) for h in reversed(halves)])

    def score(rows: Iterable[tuple]) -> Iterator[tuple]:
        for text, half in rows:
            counts = text_counts(text or b"")
            yield (None if fails_rules(counts[0], counts[4]) else mean_ratio(text, models.value[half]),)

    scores = stored(add_columns(trusted, [], ["text", "half"], score, "score double").dropna(), "trusted-scores")
    # Spark keeps no more than the lowest scores, one for each document that may be lost.
    passing = scores.orderBy("score").offset(int(lost * scores.count())).first()
    return passing["score"] if passing else -np.inf


def judge_quality(docs: DataFrame, labels: DataFrame, lost: float = 0.001) -> DataFrame:
    """Per document: the counts of `text_counts`, whether the fixed rules fail
    it, its score, and whether it is kept."""
    bits = bucket_bits(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    count = lambda part: count_buckets(part, lambda text: buckets(text, bits), bits)
    trusted = stored(trusted_texts(docs, labels), "trusted-documents")
    corpus, halves = count(docs), [count(trusted.where(F.col("half") == k)) for k in (0, 1)]
    threshold = passing_score(trusted, halves, corpus, lost)
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(sum(halves), corpus).astype(np.float32))

    def judge(rows: Iterable[tuple]) -> Iterator[tuple]:
        for (text,) in rows:
            text = text or b""
            counts, score = text_counts(text), mean_ratio(text, ratios.value)
            failed = fails_rules(counts[0], counts[4])
            yield *counts, failed, not failed and score >= threshold, score

    return add_columns(
        docs.select("doc_id", F.col("text").cast("binary").alias("text")), ["doc_id"], ["text"], judge,
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
        "base_failed boolean, kept boolean, score double",
    )
