"""SentencePiece encoding with merge dropout, and decoding.

Text is encoded with the pieces and scores of a SentencePiece BPE model. All
candidate merges of a word wait on an agenda, best score first. Each candidate
taken from it is skipped with probability `dropout`, by random numbers that
follow from the seed, the document (its id and text) and the word's position.
So the same seed always gives the same tokens, while every occurrence of a word
is segmented by itself. With `dropout` 0 the tokens are those of the model's own
encoder.

Every segmentation decodes to exactly the text it came from: characters
without a piece, the space mark itself among them, are written as bytes.

What follows a skipped candidate depends only on the word and on what was
skipped before. These states of a word are merged once, many side by side, and
kept; an occurrence draws which candidates it skips and moves from state to
state. A null or empty text has no tokens.
"""

from __future__ import annotations

import hashlib
import math
import re
import sys
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import chain, count, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from feedlens.llm.common import add_columns, in_portions
from feedlens.llm.shingles import mix

STATES_KEPT = 1_000_000
STATES_AT_ONCE = 20_000
SHORT_CHARS = 32
BYTES_AT_ONCE = 500_000
NO_MERGE = 1 << 30
GONE = -2  # a part that its left neighbour has taken in
SPACE_MARK = "▁"
#: No piece joins a line break to anything, or a space to what stands before it.
UNIT = re.compile(r" *[^ \n]+| +|\n")
_MASK = 0xFFFFFFFF
_STEP, _TURN = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1B54A32D192ED03)

#: A unit after some skips: where its characters are, the state before the last
#: skip, the skipped merge, the number of merges before it, the merges that follow
#: if nothing more is skipped, and the tokens they lead to.
STATE = np.dtype([(name, np.int32) for name in (
    "text", "length", "parent", "skipped", "merged", "merges", "n_merges", "tokens", "n_tokens",
)])


@dataclass(frozen=True)
class Vocabulary:
    """The ids of single bytes and characters, the bytes of every id, and for each pair of pieces
    that merge the merge's rank and result. Pieces with a better score rank first."""

    byte_ids: list[int]
    content: list[bytes]
    characters: np.ndarray  # the piece of every code point, or -1
    merges: dict[int, int]  # left id << 20 | right id: rank
    pairs: np.ndarray  # the keys of `merges`, sorted
    pair_ranks: np.ndarray
    results: np.ndarray  # by rank


def load_vocabulary(model_file: str) -> Vocabulary:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids, byte_ids, content = {}, [0] * 256, []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            value = int(piece[3:-1], 16)
            byte_ids[value] = i
            content.append(bytes([value]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            content.append(b"")
        else:
            text = piece.replace(SPACE_MARK, " ")
            ids[text] = i
            content.append(text.encode())
    results = sorted(ids.values(), key=lambda i: (-model.get_score(i), i))
    ranks = {i: r for r, i in enumerate(results)}
    merges = {
        ids[a] << 20 | ids[b]: ranks[i]
        for text, i in ids.items()
        for k in range(1, len(text))
        if (a := text[:k]) in ids and (b := text[k:]) in ids
    }
    characters = np.full(sys.maxunicode + 1, -1, np.int32)
    for text, i in ids.items():
        if len(text) == 1:
            characters[ord(text)] = i
    pairs = np.array(sorted(merges), np.int64)
    return Vocabulary(
        byte_ids, content, characters, merges, pairs, np.array([merges[p] for p in pairs.tolist()], np.int64), np.array(results)
    )


class Rows:
    """An array that grows at its end."""

    def __init__(self, dtype: np.dtype | type):
        self.data, self.size = np.empty(1024, dtype), 0

    def add(self, rows: np.ndarray) -> None:
        end = self.size + len(rows)
        if end > len(self.data):
            self.data = np.concatenate([self.data, np.empty(end, self.data.dtype)])
        self.data[self.size : end] = rows
        self.size = end


class MergedUnits:
    """The states of units of text and their tokens."""

    def __init__(self, vocabulary: Vocabulary, dropout: float):
        self.vocabulary, self.dropout = vocabulary, dropout
        self.log_kept = math.log1p(-dropout) if dropout < 1 else -math.inf
        self.results = vocabulary.results.tolist()
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}  # the state of a unit without skips
        self.states, self.points, self.tokens = Rows(STATE), Rows(np.uint32), Rows(np.int32)
        self.merges = Rows(np.int32)  # place << 20 | rank
        self.after_skip = Rows(np.int32)  # for each merge the state that skipping it leads to, or -1

    def gaps(self, key: np.ndarray, turn: np.ndarray) -> np.ndarray:
        """How many candidates are merged before the next one is skipped, after `turn` skips."""
        uniform = ((mix(key + turn.astype(np.uint64) * _TURN) >> np.uint64(11)) + 0.5) * 2.0**-53
        return np.minimum(np.log(uniform) / self.log_kept, NO_MERGE).astype(np.int64)

    def segment(self, units: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all units, one after the other, and how many each has.
        A unit's key decides what it skips."""
        if self.states.size > STATES_KEPT:
            self.clear()
        state = np.fromiter(map(self.known.get, units, repeat(-1)), np.int64, len(units))
        missing = np.flatnonzero(state < 0)
        self.learn({u for i in missing.tolist() if len(u := units[i]) <= SHORT_CHARS})
        state[missing] = [self.known.get(units[i], -1) for i in missing.tolist()]
        short, long = np.flatnonzero(state >= 0), np.flatnonzero(state < 0)
        last = self.follow(state[short], keys[short])
        found = self.states.data[last]
        start, size = np.empty((2, len(units)), np.int64)
        start[short], size[short] = found["tokens"], found["n_tokens"]
        kept = self.tokens.size
        for i in long.tolist():
            merged = self.merge(units[i], keys[i : i + 1])
            start[i], size[i] = self.tokens.size, len(merged)
            self.tokens.add(np.array(merged, np.int32))
        self.tokens.size = kept
        at = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
        return self.tokens.data[at], size

    def follow(self, state: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """The states that units end in, from their states without skips."""
        going, turn = np.arange(len(state) if self.dropout else 0), 0
        while len(going):
            at, gap = state[going], self.gaps(keys[going], np.array([turn]))
            more = gap < self.states.data["n_merges"][at]
            going, at = going[more], at[more]
            merge = self.states.data["merges"][at] + gap[more]
            new = np.flatnonzero(self.after_skip.data[merge] < 0)
            _, one = np.unique(merge[new], return_index=True)
            self.skip(at[new[one]], merge[new[one]], turn)
            state[going] = self.after_skip.data[merge]
            turn += 1
        return state

    def learn(self, units: set[str]) -> None:
        """Add the states without skips of short units that are not known yet."""
        new = list(units)
        rows = np.zeros(len(new), STATE)
        rows["length"] = [len(u) for u in new]
        rows["text"] = self.points.size + np.cumsum(rows["length"]) - rows["length"]
        self.points.add(np.frombuffer("".join(new).encode("utf-32-le"), np.uint32))
        self.known.update(zip(new, range(self.states.size, self.states.size + len(new))))
        self.add_states(rows, np.empty((len(new), 0), np.int32))

    def skip(self, state: np.ndarray, merge: np.ndarray, turn: int) -> None:
        """Add the states that follow when states with `turn` skips skip one of their merges."""
        rows = self.states.data[state]
        rows["merged"] += (merge - rows["merges"]).astype(np.int32)
        rows["parent"], rows["skipped"] = state, self.merges.data[merge]
        skips = [rows["skipped"]]
        for _ in range(turn):
            skips.append(self.states.data["skipped"][state])
            state = self.states.data["parent"][state]
        self.after_skip.data[merge] = np.arange(self.states.size, self.states.size + len(rows))
        self.add_states(rows, np.stack(skips, 1))

    def add_states(self, rows: np.ndarray, skips: np.ndarray) -> None:
        for i in range(0, len(rows), STATES_AT_ONCE):
            part = rows[i : i + STATES_AT_ONCE]
            self.merge_short(part, skips[i : i + STATES_AT_ONCE])
            self.states.add(part)

    def candidates(self, skips: np.ndarray, place: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks of merges of neighbours; `NO_MERGE` where there is none or it is skipped."""
        pairs, ranks = self.vocabulary.pairs, self.vocabulary.pair_ranks
        wanted = left << 20 | right
        at = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
        rank = np.where(pairs[at] == wanted, ranks[at], NO_MERGE)
        merge = place << 20 | rank
        for skipped in skips.T:
            rank = np.where(merge == skipped.reshape(-1, *[1] * (merge.ndim - 1)), NO_MERGE, rank)
        return rank

    def merge_short(self, rows: np.ndarray, skips: np.ndarray) -> None:
        """Merge the units of many states side by side, and fill in the merges and tokens.

        Each turn takes the best candidate from every unit's agenda, so all
        units in work lose one part per turn and always have equally many.
        Shorter units join when the others have come down to their length.
        """
        results, pieces = self.vocabulary.results, self.vocabulary.characters
        length = rows["length"].astype(np.int64)
        longest = int(length.max())
        unit = np.empty(0, np.int64)
        parts, places, agenda = (np.empty((0, n), np.int64) for n in (longest, longest, longest - 1))
        made, total = np.zeros((len(rows), longest), np.int32), np.zeros(len(rows), np.int64)
        for width in range(longest, 0, -1):
            if len(more := np.flatnonzero(length == width)):
                points = self.points.data[rows["text"][more][:, None] + np.arange(width)]
                new_parts = pieces[points].astype(np.int64)
                new_places = np.broadcast_to(np.arange(width), new_parts.shape)
                found = self.candidates(skips[more], new_places[:, :-1], new_parts[:, :-1], new_parts[:, 1:])
                unit, parts, places, agenda = (
                    np.concatenate(x) for x in ((unit, more), (parts, new_parts), (places, new_places), (agenda, found))
                )
            row = np.arange(len(unit))
            best = agenda.argmin(1) if width > 1 else np.zeros(len(unit), np.int64)
            rank = agenda[row, best] if width > 1 else np.full(len(unit), NO_MERGE)
            done = rank == NO_MERGE
            total[unit[done]] = length[unit[done]] - width
            self.keep(rows, unit[done], parts[done], places[done])
            going = np.flatnonzero(~done)
            if width == 1:
                break
            unit, best, rank, row = unit[going], best[going], rank[going], row[: len(going)]
            stay = np.arange(width) != best[:, None] + 1
            parts, places = (x[going][stay].reshape(len(going), width - 1) for x in (parts, places))
            agenda = agenda[going][np.arange(width - 1) != best[:, None]].reshape(len(going), width - 2)
            parts[row, best] = results[rank]
            made[unit, length[unit] - width] = places[row, best] << 20 | rank
            for left in (best - 1, best):
                i = np.flatnonzero((left >= 0) & (left < width - 2))
                at = left[i]
                agenda[i, at] = self.candidates(skips[unit[i]], places[i, at], parts[i, at], parts[i, at + 1])
        turn = np.arange(longest)
        follow = made[(turn >= rows["merged"][:, None]) & (turn < total[:, None])]
        rows["n_merges"] = total - rows["merged"]
        rows["merges"] = self.merges.size + np.cumsum(rows["n_merges"]) - rows["n_merges"]
        self.merges.add(follow)
        self.after_skip.add(np.full(len(follow), -1))

    def keep(self, rows: np.ndarray, unit: np.ndarray, parts: np.ndarray, places: np.ndarray) -> None:
        """Note the tokens of finished units with equally many parts."""
        rows["tokens"][unit] = self.tokens.size + np.arange(len(unit)) * parts.shape[1]
        rows["n_tokens"][unit] = parts.shape[1]
        self.tokens.add(parts.ravel())
        for i in np.flatnonzero((parts < 0).any(1)).tolist():
            characters = map(chr, self.points.data[rows["text"][unit[i]] + places[i]].tolist())
            spelled = self.spell(parts[i].tolist(), characters)
            rows["tokens"][unit[i]], rows["n_tokens"][unit[i]] = self.tokens.size, len(spelled)
            self.tokens.add(np.array(spelled))

    def spell(self, parts: list[int], characters: Iterable[str]) -> list[int]:
        """The parts, with bytes for characters without a piece (-1)."""
        found: list[int] = []
        for p, c in zip(parts, characters):
            found.extend([p] if p >= 0 else [self.vocabulary.byte_ids[b] for b in c.encode()])
        return found

    def merge(self, unit: str, key: np.ndarray) -> list[int]:
        """Merge one unit of any length, in time that hardly grows faster than it."""
        merges, results = self.vocabulary.merges, self.results
        parts = self.vocabulary.characters[np.frombuffer(unit.encode("utf-32-le"), np.uint32)].tolist()
        size = len(parts)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        gaps = chain.from_iterable(self.gaps(key, np.arange(i, i + 64)).tolist() for i in count(0, 64))
        until_skip = next(gaps) if self.dropout else math.inf
        # The agenda orders candidates by rank, then from left to right.
        agenda = [
            rank << 32 | i for i in range(size - 1) if (rank := merges.get(parts[i] << 20 | parts[i + 1])) is not None
        ]
        heapify(agenda)
        while agenda:
            candidate = heappop(agenda)
            rank, left = candidate >> 32, candidate & _MASK
            right = after[left]
            if right >= size or parts[left] == GONE or merges.get(parts[left] << 20 | parts[right]) != rank:
                continue
            if not until_skip:
                until_skip = next(gaps)
                continue
            until_skip -= 1
            parts[left] = piece = results[rank]
            parts[right] = GONE
            after[left] = beyond = after[right]
            if beyond < size:
                before[beyond] = left
                if (rank := merges.get(piece << 20 | parts[beyond])) is not None:
                    heappush(agenda, rank << 32 | left)
            prior = before[left]
            if prior >= 0 and (rank := merges.get(parts[prior] << 20 | piece)) is not None:
                heappush(agenda, rank << 32 | prior)
        left = [i for i in range(size) if parts[i] != GONE]
        return self.spell([parts[i] for i in left], [unit[i] for i in left])


class SubwordEncoder:
    def __init__(self, vocabulary: Vocabulary, dropout: float = 0.0, seed: int = 0):
        self.vocabulary, self.seed = vocabulary, seed
        self.merged = MergedUnits(vocabulary, dropout)

    def document_key(self, doc_id: object, text: str) -> int:
        digest = hashlib.blake2b(f"{self.seed} {doc_id} ".encode(), digest_size=8)
        digest.update(text.encode())
        return int.from_bytes(digest.digest(), "little")

    def encode(self, texts: list[str], doc_ids: Iterable = repeat(None)) -> list[np.ndarray]:
        """The token ids of every text."""
        units = [UNIT.findall(" " + text) if text else [] for text in texts]
        sizes = np.array([len(u) for u in units], np.int64)
        ends = np.cumsum(sizes)
        position = np.arange(sizes.sum()) - np.repeat(ends - sizes, sizes)
        document = np.array([self.document_key(i, t) for i, t in zip(doc_ids, texts)], np.uint64)
        keys = mix(np.repeat(document, sizes) + position.astype(np.uint64) * _STEP)
        tokens, counts = self.merged.segment(list(chain.from_iterable(units)), keys)
        cuts = np.append(0, np.cumsum(counts))[np.append(0, ends)].tolist()
        return [tokens[a:b] for a, b in zip(cuts, cuts[1:])]


_encoders: dict[tuple, SubwordEncoder] = {}


def shared_encoder(model_key: int, vocabulary: Broadcast, dropout: float, seed: int) -> SubwordEncoder:
    """The encoder of this Python process, with the words it knows from earlier tasks."""
    key = (model_key, dropout, seed)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = SubwordEncoder(vocabulary.value, dropout, seed)
    return _encoders[key]


def decode(vocabulary: Vocabulary, tokens: list[np.ndarray]) -> list[bytes]:
    """The text, in UTF-8, of every token sequence, without the space that encoding puts first."""
    pieces = pa.array(vocabulary.content, pa.large_binary()).take(pa.array(np.concatenate([np.empty(0, np.int32), *tokens])))
    _, offsets, data = pieces.buffers()
    at = np.frombuffer(offsets, np.int64)[np.cumsum([0, *map(len, tokens)])].tolist()
    text = memoryview(data or b"")
    return [bytes(text[a + 1 : b]) for a, b in zip(at, at[1:])]


def encode_documents(
    docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Per row of `docs`: doc_id, n_tokens, tokens, and whether they decode to the text."""
    pieces = load_vocabulary(model_file)
    model_key = zlib.crc32(b"\n".join(pieces.content))
    vocabulary = docs.sparkSession.sparkContext.broadcast(pieces)
    id_field = docs.schema["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(model_key, vocabulary, dropout, seed)
        for whole in batches:
            for batch in in_portions(whole, ["text"], BYTES_AT_ONCE):
                texts = [t or "" for t in batch.column("text").to_pylist()]
                found = encoder.encode(texts, batch.column("doc_id").to_pylist())
                lossless = [a == b.encode() for a, b in zip(decode(encoder.vocabulary, found), texts)]
                sizes = np.array([len(ids) for ids in found], np.int32)
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *found])))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(sizes), tokens, pa.array(lossless, pa.bool_())],
                    ["doc_id", "n_tokens", "tokens", "lossless"],
                )

    schema = T.StructType([id_field, *T._parse_datatype_string("n_tokens int, tokens array<int>, lossless boolean").fields])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def decode_tokens(encoded: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, text) of documents given as (doc_id, tokens)."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(load_vocabulary(model_file))

    def texts(rows: Iterable[tuple]) -> Iterator[tuple]:
        for (ids,) in rows:
            yield (decode(vocabulary.value, [np.array(ids or [], np.int32)])[0].decode("utf-8", "replace"),)

    return add_columns(encoded, ["doc_id"], ["tokens"], texts, "text string")
