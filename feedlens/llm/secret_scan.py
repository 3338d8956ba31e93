"""Find credentials in documents, with Spark expressions only.

Three fixed rules find values assigned to names such as "password", access
key ids, and long hexadecimal strings. For other strings, two character
Markov models are compared: one of random strings, one of ordinary words and
identifiers. A long token whose mean log-likelihood ratio per character pair
reaches `threshold` is reported as kind "random", unless a fixed rule already
covers part of it.

The models are character-pair counts of labelled samples: words of at most
`SAMPLE_DOCS` documents, and digests of the same words, which are random
strings by construction. The ratio of each pair is one entry of a table whose
size is fixed by the alphabet.

A null text has no spans. Offsets count code points, the end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_DOCS = 2000
FIXED_RULES = (
    # (kind, pattern, group whose length counts, its least length)
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
#: Code points of the first and last character that a token can have, "+" and "z".
LOW, HIGH = 43, 122
WIDTH = HIGH - LOW + 1
#: Matches that are placed together. Each step copies the list so far, so one
#: list for a whole text would take time that grows with the square of its length.
BLOCK = 64
SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def bound(value: Column, body) -> Column:
    """`body` of a name for `value`, which is computed once however often it is used."""
    return F.transform(F.array(value), body)[0]


def find_spans(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """Every match from left to right as a struct; its place is the length of
    all text and matches before it, first within a block of matches, then with
    the blocks before."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    part = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole

    def step(state: Column, m: Column) -> Column:
        start = state["at"] + F.char_length(m["gap"])
        end = start + F.char_length(m["whole"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), m["part"].alias("value"))
        kept = F.when(F.char_length(m["part"]) >= least, F.array(span)).otherwise(F.array().cast(SPAN))
        return F.struct(end.alias("at"), F.concat(state["spans"], kept).alias("spans"))

    zero = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def shifted(block: Column, at: Column) -> Column:
        moved = {"start": lambda s: s["start"] + at, "end": lambda s: s["end"] + at}
        names = ("start", "rank", "end", "kind", "value")
        return F.transform(block["spans"], lambda s: F.struct(*[moved.get(n, lambda s, n=n: s[n])(s).alias(n) for n in names]))

    def joined(blocks: Column) -> Column:
        none = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
        starts = F.aggregate(blocks, none, lambda state, block: F.struct(
            (state["at"] + block["at"]).alias("at"), F.concat(state["starts"], F.array(state["at"])).alias("starts")
        ))["starts"]
        return F.flatten(F.zip_with(blocks, starts, shifted))

    def place(found: Column) -> Column:
        matches = F.arrays_zip(
            F.slice(F.split(text, pattern), 1, F.size(found)).alias("gap"), found.alias("whole"), part.alias("part")
        )
        blocks = bound(matches, lambda m: F.transform(
            F.sequence(F.lit(1), F.size(m), F.lit(BLOCK)), lambda first: F.aggregate(F.slice(m, first, BLOCK), zero, step)
        ))
        return F.when(F.size(found) > 0, bound(blocks, joined)).otherwise(F.array().cast(SPAN))

    return bound(whole, place)


def _pairs(token: Column) -> Column:
    """The token's neighbouring characters as indices of the ratio table."""
    code = lambda chars, i: F.ascii(F.get(chars, i)) - LOW
    return bound(F.split(token, ""), lambda chars: F.transform(
        F.sequence(F.lit(1), F.array_size(F.filter(chars, lambda c: c != "")) - 1),
        lambda i: code(chars, i - 1) * WIDTH + code(chars, i),
    ))


def labelled_samples(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """(token, random): ordinary words, and digests of them in hexadecimal and base64."""
    ids = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
    word = (
        docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
        .select(F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit("[A-Za-z][A-Za-z_-]{5,}"), F.lit(0)))).alias("word"))
        .distinct()
    )
    digest = F.sha2("word", 256)
    base64 = F.translate(F.base64(F.unhex(digest)), "=", "")
    return word.select(F.explode(F.array(
        F.struct(F.col("word").alias("token"), F.lit(False).alias("random")),
        F.struct(digest.alias("token"), F.lit(True).alias("random")),
        F.struct(base64.alias("token"), F.lit(True).alias("random")),
    )).alias("s")).select("s.*")


def train_ratios(samples: DataFrame) -> list[float]:
    """log P(pair | random) - log P(pair | ordinary) of every character pair."""
    counts = (
        samples.select("random", F.explode(_pairs(F.col("token"))).alias("pair"))
        .groupBy("pair").agg(F.count_if("random").alias("r"), F.count_if(~F.col("random")).alias("o"))
    )
    size = float(WIDTH * WIDTH)
    total = counts.agg(F.coalesce(F.sum("r"), F.lit(0)).alias("all_r"), F.coalesce(F.sum("o"), F.lit(0)).alias("all_o"))
    both = total.first()
    ratio = F.log((F.col("r") + 0.5) / (both["all_r"] + size / 2)) - F.log((F.col("o") + 0.5) / (both["all_o"] + size / 2))
    table = [0.0] * (WIDTH * WIDTH)
    for row in counts.select("pair", ratio.alias("ratio")).collect():
        table[row["pair"]] = row["ratio"]
    return table


def randomness(token: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio per character pair: above 0 when the token
    looks more like a random string than like a word."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")
    pairs = _pairs(token)
    return bound(pairs, lambda p: F.try_divide(
        F.aggregate(p, F.lit(0.0), lambda total, i: total + F.get(table, i)), F.size(p)
    ))


def scan_secrets(docs: DataFrame, ratios: list[float], threshold: float = 0.8) -> DataFrame:
    """(doc_id, fixed, random): spans of the fixed rules and of the models."""
    text = F.coalesce("text", F.lit(""))
    fixed = F.concat(*[find_spans(text, kind, i, *rule) for i, (kind, *rule) in enumerate(FIXED_RULES)])
    tokens = find_spans(text, "random", len(FIXED_RULES), TOKEN, 0, 0)
    found = docs.select("doc_id", F.array_sort(fixed).alias("fixed"), tokens.alias("tokens"))
    # Spans are in order of start. Blocks of them that lie elsewhere are passed over as a whole.
    blocks = F.transform(F.sequence(F.lit(1), F.size("fixed"), F.lit(BLOCK)), lambda first: bound(
        F.slice("fixed", first, BLOCK),
        lambda b: F.struct(F.get(b, F.lit(0))["start"].alias("start"), F.array_max(F.transform(b, lambda s: s["end"])).alias("end"), b.alias("spans")),
    ))
    blocks = F.when(F.size("fixed") > 0, blocks).otherwise(F.array())
    overlap = lambda t, s: (t["start"] < s["end"]) & (s["start"] < t["end"])
    taken = lambda t, within: F.exists(within, lambda b: overlap(t, b) & F.exists(b["spans"], lambda s: overlap(t, s)))
    random = bound(blocks, lambda within: F.filter(
        "tokens", lambda t: ~taken(t, within) & (randomness(t["value"], ratios) >= threshold)
    ))
    return found.select("doc_id", "fixed", random.alias("random"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secrets_report(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Per document: spans by fixed rule, their digest, and all spans as text."""
    found = scan_secrets(docs, train_ratios(labelled_samples(docs)), threshold)
    count = lambda kind: F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(rule[0]) for rule in FIXED_RULES],
        F.sha2(_listed(F.col("fixed")), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat("fixed", "random"))).alias("spans"),
    )
