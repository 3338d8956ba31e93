"""Allow or block web addresses by pattern rules.

Each rule is filed under its rarest literal token: of the tokens that every
matching address must contain, the one that the fewest addresses have. The
tokens of an address fetch its candidate rules from that index, and only those
run their regular expression, so the cost per address does not grow with the
number of rules.

Rules are configuration: a list given by the caller that travels to the
executors with the tasks. A list longer than `BLOCK_RULES` is cut into blocks;
addresses pass through one index after another and keep the longest rule that
fits, so no process holds a large index. Token counts cover all addresses and are
pre-aggregated; only the counts of tokens in rules come back.

A null address, or one without "://", has an empty host and path.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common import add_columns, lower_ascii

BLOCK_RULES = 100_000
TOKEN = re.compile(r"[A-Za-z0-9]+")


@dataclass(frozen=True)
class UrlRule:
    """`name` is a host and the start of a path, "example.net/en/", which fits
    that host and its subdomains; or, with `anywhere`, words that the host
    must hold side by side between any marks, "cheap-pills"."""

    verdict: str
    name: str
    anywhere: bool = False

    @property
    def pattern(self) -> str:
        if self.anywhere:
            inner = "[^A-Za-z0-9/]+".join(TOKEN.findall(self.name))
            return rf"(?:[^/]*[^A-Za-z0-9/])?{inner}(?![A-Za-z0-9])"
        return r"(?:[^/]*\.)?" + re.escape(self.name)

    @property
    def tokens(self) -> list[str]:
        """Literal tokens that end inside the rule, so each is a whole token of the address."""
        return [m[0] for m in TOKEN.finditer(self.name) if self.anywhere or m.end() < len(self.name)]


@lru_cache(maxsize=BLOCK_RULES)
def compiled(rule: UrlRule) -> re.Pattern:
    """The rule's expression, compiled when an address first needs it."""
    return re.compile(rule.pattern, re.S)


SECTION_RULES = (
    UrlRule("block", "net/"),
    UrlRule("allow", "example.net/en/"),
    UrlRule("block", "example.com/de/"),
    UrlRule("allow", "org/fr/"),
)

JUNK_HOST_RULES = tuple(
    UrlRule("block", words, anywhere=True)
    for words in (
        "adult", "casino", "cheap-pills", "escort", "free-money", "gambling", "hacked", "lottery", "malware",
        "payday-loans", "pharmacy", "phishing", "pills", "poker", "porn", "sex", "spam", "viagra", "warez", "xxx",
    )
)


def url_host(url: Column) -> Column:
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def token_counts(addresses: DataFrame, rules: Sequence[UrlRule]) -> dict[str, int]:
    """How many addresses have each token that some rule names."""
    wanted = addresses.sparkSession.createDataFrame(sorted({(t,) for r in rules for t in r.tokens}), "token string")
    found = (
        addresses.select(F.explode(F.array_distinct(F.regexp_extract_all(F.concat("host", "path"), F.lit("[A-Za-z0-9]+"), F.lit(0)))).alias("token"))
        .join(F.broadcast(wanted), "token")
        .groupBy("token").count()
    )
    return {r["token"]: r["count"] for r in found.collect()}


def rule_index(rules: Sequence[UrlRule], counts: dict[str, int]) -> dict[str, list[UrlRule]]:
    """Rules by their rarest token; those without a token under ""."""
    index: dict[str, list[UrlRule]] = {}
    for rule in rules:
        rarest = min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default="")
        index.setdefault(rarest, []).append(rule)
    return index


def judge_urls(
    pages: DataFrame, rules: Sequence[UrlRule] = SECTION_RULES, fallback: Sequence[UrlRule] = JUNK_HOST_RULES
) -> DataFrame:
    """Per row of `pages` (page_id, url): host, path, the longest of `rules`
    that fits, and the verdict. Where none fits, an address that any of the
    `fallback` rules fits gets that rule's verdict, and all others are allowed.
    """
    addresses = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    everything = [*dict.fromkeys([*rules, *fallback])]
    counts, first = token_counts(addresses, everything), frozenset(rules)
    order = lambda fit: (len(fit[0]), fit[0])

    def judge_by(index: dict[str, list[UrlRule]]):
        def judge(rows: Iterable[tuple]) -> Iterator[tuple]:
            for host, path, *before in rows:
                address = host + path
                fits = [r for t in {"", *TOKEN.findall(address)} for r in index.get(t, ()) if compiled(r).match(address)]
                own, other = [(before[0], before[1])], [(before[2], before[3])]
                for r in fits:
                    (own if r in first else other).append((r.name, r.verdict))
                best = [max((f for f in found if f[0] is not None), key=order, default=(None, None)) for found in (own, other)]
                yield *best[0], *best[1]

        return judge

    state = ["rule", "verdict", "other", "other_verdict"]
    judged = addresses.select("*", *[F.lit(None).cast("string").alias(c) for c in state])
    for i in range(0, len(everything), BLOCK_RULES):
        judge = judge_by(rule_index(everything[i : i + BLOCK_RULES], counts))
        judged = add_columns(
            judged, ["page_id", "host", "path"], ["host", "path", *state], judge, ", ".join(f"{c} string" for c in state)
        )
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", "other_verdict", F.lit("allow")).alias("verdict"))
