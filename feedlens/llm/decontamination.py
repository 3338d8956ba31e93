"""Find and remove passages of benchmark items in training documents.

All items are put into one generalised suffix automaton over words. Documents
stream through it word by word; the automaton keeps the length of the longest
item passage that ends at the current word. Where that length reaches
`window` words, the passage is contaminated. An item shorter than the window
counts where it occurs whole.

The automaton is built for a bounded number of item words at a time. A larger
benchmark is split into blocks, and the documents pass through one automaton
after another, so neither the driver nor an executor ever holds all items.
Documents are not shuffled.

Words are runs of digits, letters and non-ASCII characters, A-Z in lower case.
Texts that are null or have no words, on either side, match nothing. Items
without an id still contaminate but are not listed; repeated rows change
nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common import add_columns, keyed_rows, stored, with_text

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPANS = "array<struct<start:bigint,end:bigint>>"
MARKS = f"n_words bigint, n_hit bigint, spans {SPANS}, items array<string>, cut_text string"


def words(text: bytes | None) -> list[bytes]:
    return WORD.findall(text.lower()) if text else []


class ItemAutomaton:
    """Suffix automaton of several word sequences.

    A state stands for all passages that end at the same places in the items;
    `length` is that of its longest passage, `link` the state of the longest
    passage ending at more places.
    """

    def __init__(self, items: Iterable[tuple[str | None, bytes | None]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        sequences = [(name, w) for name, text in items if (w := words(text))]
        for _, sequence in sequences:
            last = 0
            for word in sequence:
                last = self._extend(last, word)
        self.entry = self._window_states()
        self.holders: dict[int, set] = {}
        self.whole: dict[int, list[tuple[int, str | None]]] = {}
        for name, sequence in sequences:
            state = 0
            for i, word in enumerate(sequence, 1):
                state = self.next[state][word]
                if i >= window:
                    self.holders.setdefault(self.entry[state], set()).add(name)
            if len(sequence) < window:
                self.whole.setdefault(state, []).append((len(sequence), name))
        self.nearest = self._nearest_whole()

    def _state(self, transitions: dict[bytes, int], link: int, length: int) -> int:
        self.next.append(transitions)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, target: int, word: bytes) -> int:
        """The state for exactly the passages of `state` followed by `word`."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(dict(self.next[target]), self.link[target], self.length[state] + 1)
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, self.next[last][word], word)
        new = self._state({}, 0, self.length[last] + 1)
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, self.next[state][word], word)
        return new

    def _by_length(self) -> list[int]:
        return sorted(range(1, len(self.next)), key=self.length.__getitem__)

    def _window_states(self) -> list[int]:
        """For each state, the one that holds the last `window` words of its passages."""
        entry = list(range(len(self.next)))
        for s in self._by_length():
            if self.length[self.link[s]] >= self.window:
                entry[s] = entry[self.link[s]]
        return entry

    def _nearest_whole(self) -> list[int]:
        """For each state, the nearest on its chain of links at which a short item ends."""
        nearest = [-1] * len(self.next)
        for s in self._by_length():
            nearest[s] = s if s in self.whole else nearest[self.link[s]]
        return nearest

    def match(self, text: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Contaminated word ranges [start, end), in order and apart, and the items' names."""
        following, link, length, window = self.next, self.link, self.length, self.window
        short = bool(self.whole)
        spans: list[tuple[int, int]] = []
        found: set = set()
        state = matched = 0
        for i, word in enumerate(text, 1):
            target = following[state].get(word)
            if target is not None:
                matched += 1
            elif state:
                state = link[state]
                while state >= 0 and word not in following[state]:
                    state = link[state]
                if state < 0:
                    state = matched = 0
                    continue
                matched = length[state] + 1
                target = following[state][word]
            else:
                continue
            state = target
            reach = 0
            if matched >= window:
                found |= self.holders[self.entry[state]]
                reach = matched
            if short and (s := self.nearest[state]) >= 0:
                while s >= 0:
                    for size, name in self.whole[s]:
                        if size <= matched:
                            found.add(name)
                            reach = max(reach, size)
                    s = self.nearest[link[s]]
            if reach:
                start = i - reach
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, i))
        return spans, found


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def cut_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the given ranges of words and what stands between them."""
    places = [m.span() for m in WORD.finditer(text.lower())]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at : places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, text[at:]])


def _blocks(items: DataFrame, block_bytes: int) -> Iterator[list[tuple[str | None, bytes | None]]]:
    """The benchmark's distinct rows in groups of about `block_bytes` of text, one at least."""
    rows = items.select(F.col("item_id").cast("string"), F.col("text").cast("binary").alias("text")).distinct()
    n = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    for k in range(n):
        part = rows.where(F.pmod(F.xxhash64("text"), F.lit(n)) == k)
        yield [(r["item_id"], r["text"] and bytes(r["text"])) for r in part.collect()]


def mark_contamination(
    docs: DataFrame, carried: str, items: DataFrame, window: int = 10, block_bytes: int = 4_000_000, cut: bool = False
) -> DataFrame:
    """Per row of `docs`: the column `carried`, n_words, n_hit (words inside item
    passages), spans (their word ranges), items (ids of the items found) and,
    with `cut`, the text without the spans."""
    marked = docs.select(
        carried, F.col("text").cast("binary").alias("text"),
        F.array().cast(SPANS).alias("spans"), F.array().cast("array<string>").alias("items"),
    )
    for k, block in enumerate(_blocks(items, block_bytes)):
        automaton = docs.sparkSession.sparkContext.broadcast(ItemAutomaton(block, window))

        def mark(rows: Iterable[tuple], automaton=automaton) -> Iterator[tuple]:
            for text, spans, names in rows:
                own = words(text)
                new, found = automaton.value.match(own)
                if spans:
                    new = merge_spans(new + [(s["start"], s["end"]) for s in spans])
                yield (
                    len(own), sum(b - a for a, b in new), [{"start": a, "end": b} for a, b in new],
                    [*names, *(x for x in found if x is not None)],
                    cut_words(text, new).decode() if cut and new else None,
                )

        if k:
            marked = stored(marked, "decontamination")
        marked = add_columns(marked, [carried, "text"], ["text", "spans", "items"], mark, MARKS)
    return marked.withColumn("text", F.coalesce("cut_text", F.col("text").cast("string"))).drop("cut_text")


def contamination_report(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Per document: its words, those inside item passages, and the items found."""
    marked = mark_contamination(docs, "doc_id", items, window)
    names = F.array_sort(F.array_distinct("items"))
    return marked.withColumn("items", names).select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def remove_contamination(
    docs: DataFrame, items: DataFrame, window: int = 10, max_coverage: float = 0.8
) -> DataFrame:
    """The documents, all columns kept, without item passages. A document with
    more than `max_coverage` of its words in such passages goes as a whole."""
    marked = mark_contamination(keyed_rows(docs), "row", items, window, cut=True)
    kept = marked.where(F.col("n_hit") <= F.lit(max_coverage) * F.col("n_words"))
    return with_text(kept, F.col("text"), docs.columns)
