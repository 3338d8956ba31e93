"""Plain Python versions of the corpus operators, for small inputs.

Each takes rows as dictionaries and returns {id: result}.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import xxhash


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower_ascii(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def line_dedup(docs, min_chars=10):
    held = defaultdict(set)
    split = {d: [(x, lower_ascii(x.strip(" \t\n\x0b\x0c\r"))) for x in (t or "").split("\n")] for d, t in docs}
    for d, lines in split.items():
        for _, key in lines:
            held[key].add(d)
    out = {}
    for d, lines in split.items():
        kept = [x for x, key in lines if len(key) < min_chars or min(held[key]) == d]
        out[d] = (len(lines), len(lines) - len(kept), sha256("\n".join(kept)))
    return out


def contamination(docs, items, window=10):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for name, text in items:
        w = word.findall(lower_ascii(text or ""))
        for i in range(max(1, len(w) - window + 1)) if w else ():
            windows[tuple(w[i : i + window])].add(str(name))
    sizes = {len(w) for w in windows}
    out = {}
    for d, text in docs:
        w = word.findall(lower_ascii(text or ""))
        hit, names = set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if (t := tuple(w[i : i + n])) in windows:
                    hit.update(range(i, i + n))
                    names |= windows[t]
        out[d] = (len(w), len(hit), len(names), sha256(",".join(sorted(names))), bool(hit))
    return out


def archive(pages, min_bytes=0):
    payloads = {p: (h or "").encode() for p, h in pages}
    first = {}
    for p in sorted(payloads):
        first.setdefault(payloads[p], p)
    out = {}
    for p, x in payloads.items():
        revisit = len(x) >= min_bytes and first[x] != p
        digest = base64.b32encode(hashlib.sha1(x).digest()).decode()
        out[p] = (len(x), digest, "revisit" if revisit else "response", first[x] if revisit else None)
    return out


SECTIONS = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def url_rules(pages):
    out = {}
    for p, url in pages:
        host = path = ""
        if url and "://" in url:
            rest = url.split("://", 1)[1]
            host = re.split("[/?#]", rest, maxsplit=1)[0]
            path = re.split("[?#]", rest[len(host):], maxsplit=1)[0]
            host = lower_ascii(host)
        fits = [(h + s, v) for v, h, s in SECTIONS if (host == h or host.endswith("." + h)) and path.startswith(s)]
        rule = max(fits, key=lambda x: len(x[0]), default=None)
        out[p] = (host, path, rule and rule[0], rule and rule[1])
    return out


def jaccard_sets(docs, n=5):
    out = {}
    for d, text in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text or ""))
        out[d] = {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()
    return out


def jaccard_components(docs, percent=75):
    sets = jaccard_sets(docs)
    parent = {d: d for d in sets}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    holders = defaultdict(list)
    for d, s in sets.items():
        for x in s:
            holders[x].append(d)
    shared = Counter()
    for ids in holders.values():
        for i, a in enumerate(ids):
            for b in ids[i + 1 :]:
                shared[a, b] += 1
    for (a, b), both in shared.items():
        if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    return {d: (len(s), root(d)) for d, s in sets.items()}


def repeated_bytes(docs, size=50):
    first = {}
    texts = {d: (t or "").encode() for d, t in docs}
    for d in sorted(texts):
        for i in range(len(texts[d]) - size + 1):
            first.setdefault(texts[d][i : i + size], d)
    out = {}
    for d, t in texts.items():
        gone = bytearray(len(t))
        for i in range(len(t) - size + 1):
            if first[t[i : i + size]] < d:
                gone[i : i + size] = b"\1" * size
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        out[d] = (len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def text_base(docs):
    out = {}
    for d, text in docs:
        text = text or ""
        word = re.compile(r"[^\x20\x09-\x0D]+")
        w = word.findall(text)
        lines = Counter(x for x in text.split("\n") if word.search(x))
        grams = defaultdict(list)
        for i in range(len(w) - 2):
            grams[tuple(w[i : i + 3])].append(i)
        repeated = {i + k for at in grams.values() if len(at) > 1 for i in at for k in range(3)}
        failed = len(w) < 50 or 100 * len(repeated) > 50 * len(w)
        out[d] = (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(n - 1 for n in lines.values()), len(repeated), failed,
        )
    return out


SECRETS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def base_secrets(docs):
    out = {}
    for d, text in docs:
        spans = [
            (m.start(), k, f"{kind}:{m.start()}:{m.end()}", kind)
            for k, (kind, pattern, group, least) in enumerate(SECRETS)
            for m in re.finditer(pattern, text or "")
            if len(m[group]) >= least
        ]
        kinds = Counter(s[3] for s in spans)
        out[d] = (kinds["assign"], kinds["access"], kinds["hex"], sha256(",".join(s[2] for s in sorted(spans))))
    return out


def vector_codes(rows, parts=8, entries=16, rounds=6):
    """{id: (code, error, error of its label, digest)} by plain nearest-entry search."""
    kept = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: r[0])
    width = len(kept[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            members = defaultdict(list)
            for v in cut:
                members[nearest(p, v[p])[1]].append(v[p])
            books[p] = [[sum(x) // len(members[k]) for x in zip(*members[k])] if k in members else e for k, e in enumerate(books[p])]
    found = [[nearest(p, v[p]) for p in range(parts)] for v in cut]
    of_label = Counter()
    for (_, _, label), near in zip(kept, found):
        of_label[label] += sum(d for d, _ in near)
    digest = sha256(",".join(str(x) for book in books for e in book for x in e))
    return {
        i: ("".join(f"{k:02x}" for _, k in near), sum(d for d, _ in near), of_label[label], digest)
        for (i, _, label), near in zip(kept, found)
    }


def resampled(docs, items, percent=25, min_words=20, seed=7, buckets=10_000):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def features(text):
        w = word.findall(lower_ascii(text or ""))
        return len(w), [zlib.crc32(x.encode()) % buckets for x in [*w, *map(" ".join, zip(w, w[1:]))]]

    found = {d: features(t) for d, t in docs}
    corpus, target = Counter(), Counter()
    for _, f in found.values():
        corpus.update(f)
    for _, text in items:
        target.update(features(text)[1])
    all_corpus, all_target = sum(corpus.values()) + buckets, sum(target.values()) + buckets
    out = {}
    for d, (_, f) in found.items():
        gains = [math.floor(1000 * math.log((target[b] + 1) * all_corpus / ((corpus[b] + 1) * all_target))) for b in f]
        h = int(sha256(f"{seed}:{d}")[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        out[d] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    long = sorted((d for d in out if found[d][0] >= min_words), key=lambda d: (-out[d][2], d))
    for rank, d in enumerate(long[: percent * len(long) // 100], 1):
        out[d][3] = rank
    return {d: tuple(x) for d, x in out.items()}


def simhash_components(docs, n=3, distance=3):
    prints = {}
    for d, text in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + n]), 42) for i in range(max(1, len(w) - n + 1))] if w else []
        prints[d] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    component = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if component[a] < component[b] and (prints[a] ^ prints[b]).bit_count() <= distance:
                    component[b], changed = component[a], True
    return {d: (f"{prints[d]:016x}", component[d]) for d in prints}
