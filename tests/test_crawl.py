"""Crawl jobs: golden page, brute-force checks over the fetch log, and the
laws of the crawl steps (no failed fetch stored, reruns add nothing, the
crawl reaches a fixpoint)."""

import weakref
from html.parser import HTMLParser

import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedlens.functions.html_links import scan_anchors
from feedlens.operators import crawl
from feedlens.plans import crawl_jobs
from feedlens.sources import tables
from tests.helpers import fetched, store

BASE = "https://hoops-archive.example"

# A made-up index page for the test: a scoped container, a decoy class, repeated
# and relative links, an anchor without href and a commented-out link.
PAGE = """<div class="wide filter">
  <div><a href="/leagues/2008-october.html">Oct</a></div>
  <div><A HREF='/leagues/2008-november.html'>Nov</A></div>
</div>
<div class="filters"><a href="/other.html">Other</a></div>
<a href="/boxscores/g1.html">Box</a> <a href="/boxscores/g1.html">Again</a>
<a href="/boxscores/g2.html">Box</a> <a href="/boxscores/?day=30">Day</a> <a name="top">No link</a>
<!-- <a href="/boxscores/hidden.html">Comment</a> -->"""

INDEX_URL = BASE + "/leagues/abc_2008_games.html"


def test_golden_page_anchors():
    anchors = scan_anchors(PAGE, "div", "filter")
    assert len(anchors) == 8
    assert sum(1 for _, href, _ in anchors if href is None) == 1
    assert [href for _, href, scoped in anchors if scoped] == ["/leagues/2008-october.html", "/leagues/2008-november.html"]


def test_golden_page_jobs(spark):
    log = fetched(spark, [
        (1, INDEX_URL, "2024-06-01 00:00:00", 503, None),
        (2, INDEX_URL, "2024-06-02 00:00:00", 200, PAGE),
        (3, INDEX_URL, "2024-06-03 00:00:00", 404, None),
    ])
    res = crawl.fetch_resolution(log).first()
    assert (res.attempts, res.last_status, res.html) == (3, 404, PAGE)
    sched = sorted(r.url for r in crawl.schedule_links(log).collect())
    assert sched == [BASE + "/leagues/2008-november.html", BASE + "/leagues/2008-october.html"]
    saved = store(spark, [("standings", "abc_2008_games-october.html", BASE + "/x/abc_2008_games-october.html", PAGE),
                          ("scores", "g1.html", BASE + "/boxscores/g1.html", "")])
    box = sorted(r.file_name for r in crawl.boxscore_links(saved).collect())
    assert box == ["g1.html", "g1.html", "g2.html"]
    frontier = crawl.crawl_frontier(log, saved).where(F.col("kind") == "scores").collect()
    assert [(r.file_name, r.url) for r in frontier] == [("g2.html", BASE + "/boxscores/g2.html")]
    retry = crawl.crawl_retry_list(log, saved).where(F.col("kind") == "scores").collect()
    assert [(r.file_name, r.attempts, r.last_status) for r in retry] == [("g2.html", 0, None)]


def test_scope_handles_nesting_and_stray_end_tags():
    html = """<DIV class='filter x'><p><a href='/a'>a</a></div></div><a href='/b'>b</a>
    <div class="filter"><div class="filter"><a href="/c">c</a></div><a href="/d">d</a></div>
    <div class="x"><span class="filter"><a href="/e">e</a></span></div><a href="/f&amp;g">f</a>"""
    got = [(href, scoped) for _, href, scoped in scan_anchors(html, "div", "filter")]
    assert got == [("/a", True), ("/b", False), ("/c", True), ("/d", True), ("/e", False), ("/f&g", False)]


class _Tree(HTMLParser):
    """Independent brute force: record every element with its ancestors."""

    VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
            "source", "track", "wbr", "basefont", "bgsound", "frame", "keygen"}

    def __init__(self):
        super().__init__()
        self.open = []
        self.anchors = []

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "a":
            href = None
            for k, v in attrs:
                if k == "href":
                    href = v
            ancestors = [(t, c) for t, c in self.open]
            self.anchors.append((href, ancestors))
        if tag not in self.VOID:
            self.open.append((tag, (a.get("class") or "").split()))

    def handle_endtag(self, tag):
        names = [t for t, _ in self.open]
        if tag in names:
            i = len(names) - 1 - names[::-1].index(tag)
            self.open = self.open[:i]


def brute_anchors(html):
    t = _Tree()
    t.feed(html)
    t.close()
    return [(i + 1, href, any(tag == "div" and "filter" in cls for tag, cls in anc))
            for i, (href, anc) in enumerate(t.anchors)]


def usable_pages(spark, root):
    """The usable page of each URL, worked out row by row in Python."""
    best = {}
    for r in tables.fetched_pages(spark, root).collect():
        if r.status == 200 and r.html:
            key = (r.fetched_at, r.fetch_id)
            if r.url not in best or key > best[r.url][0]:
                best[r.url] = (key, r.html)
    return {u: h for u, (_, h) in best.items()}


@pytest.fixture(scope="module")
def pages(spark, sf001):
    return usable_pages(spark, sf001)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


def test_anchors_are_passed_on_in_small_tables():
    html = "".join(f"<a href='/{i}'>x</a>" for i in range(100))
    pages = pd.DataFrame({"page_url": [f"{BASE}/{i}" for i in range(500)], "html": [html] * 500})
    found = list(crawl._anchor_batches(None, None)(iter([pages, pages.head(0)])))
    assert max(map(len, found)) < 10_100 and sum(map(len, found)) == 50_000
    whole = pd.concat(found)
    assert list(whole["href"]) == [f"/{i}" for i in range(100)] * 500 and list(whole["pos"]) == list(range(1, 101)) * 500


def test_parsed_pages_are_let_go_before_the_next_are_read():
    def batches():
        for _ in range(3):
            pages = [pd.DataFrame({"page_url": [BASE], "html": ["<a href='/a'>x</a>"]})]
            last = weakref.ref(pages[0])
            yield pages.pop()
            assert last() is None

    assert sum(map(len, crawl._anchor_batches(None, None)(batches()))) == 3


def test_extract_links_matches_brute_force(spark, root):
    pages = usable_pages(spark, root)
    got = sorted((r.page_url, r.pos, r.href) for r in crawl.extract_links(tables.fetched_pages(spark, root)).collect())
    want = sorted((u, pos, href) for u, h in pages.items() for pos, href, _ in brute_anchors(h))
    assert got == want
    scoped = sorted(tuple(r) for r in crawl.extract_scoped_links(tables.fetched_pages(spark, root)).collect())
    want_scoped = sorted((u, pos, href) for u, h in pages.items() for pos, href, s in brute_anchors(h) if s)
    assert scoped == want_scoped


def test_frontier_matches_brute_force(spark, root):
    import re

    pages = usable_pages(spark, root)
    log, saved = tables.fetched_pages(spark, root), tables.page_store(spark, root)
    stored = {(r.kind, r.file_name) for r in saved.collect()}
    index = re.compile("^" + re.escape(BASE + "/leagues/") + ".+_[0-9]{4}_games\\.html$")
    links = []
    for u, h in pages.items():
        if index.match(u):
            links += [("standings", BASE + href) for _, href, s in brute_anchors(h) if s and href is not None]
    years = ["1994", "1995", "2008", "2009", "2014", "2017"]
    seen = set()
    for r in saved.collect():
        if r.kind == "standings" and ".html" in r.file_name and any(y in r.file_name for y in years):
            if (r.kind, r.file_name) in seen:
                continue
            seen.add((r.kind, r.file_name))
            links += [("scores", BASE + href) for _, href, _ in brute_anchors(r.html)
                      if href is not None and "boxscore" in href and ".html" in href]
    want = {}
    for kind, url in links:
        key = (kind, url.rsplit("/", 1)[-1])
        if key not in stored:
            want[key] = min(want.get(key, url), url)
    got = {(r.kind, r.file_name): r.url for r in crawl.crawl_frontier(log, saved).collect()}
    assert got == want


def _seed(spark, sf001, scratch):
    root = f"{scratch}/store"
    tables.page_store(spark, sf001).write.parquet(f"{root}/batch=seed")
    return root


def test_schedule_step_stores_only_successes_and_rerun_adds_nothing(spark, sf001, scratch, pages):
    log = tables.fetched_pages(spark, sf001)
    root = _seed(spark, sf001, scratch)
    before = {(r.kind, r.file_name) for r in tables.page_store(spark, sf001).collect()}
    added = crawl_jobs.run_schedule_step(spark, log, root).collect()
    assert added, "the test data leaves schedule pages to store"
    assert all(r.kind == "standings" and pages.get(r.url) == r.html for r in added)
    assert not {(r.kind, r.file_name) for r in added} & before
    assert len({r.file_name for r in added}) == len(added)
    assert crawl_jobs.run_schedule_step(spark, log, root).count() == 0


def test_crawl_until_done_reaches_a_fixpoint(spark, sf001, scratch):
    log = tables.fetched_pages(spark, sf001)
    root = _seed(spark, sf001, scratch)
    before = {(r.kind, r.file_name) for r in tables.page_store(spark, sf001).collect()}
    added = crawl_jobs.crawl_until_done(spark, log, root).collect()
    keys = [(r.kind, r.file_name) for r in added]
    assert len(keys) == len(set(keys)) and not set(keys) & before
    assert {k for k, _ in keys} == {"standings", "scores"}
    assert crawl_jobs.run_schedule_step(spark, log, root).count() == 0
    assert crawl_jobs.run_boxscore_step(spark, log, root).count() == 0
    assert crawl_jobs.crawl_until_done(spark, log, root).count() == 0


def test_seed_urls_cover_every_league_and_season(spark):
    log = fetched(spark, [
        (1, BASE + "/leagues/x1_1999_games-may.html", "2024-06-01 00:00:00", 404, None),
        (2, BASE + "/leagues/x1_2000_games.html", "2024-06-01 00:00:00", 200, "<a>"),
        (3, BASE + "/leagues/y-2_2000_games.html", "2024-06-01 00:00:00", 200, "<a>"),
        (4, BASE + "/boxscores/x1.html", "2024-06-01 00:00:00", 200, "<a>"),
    ])
    got = sorted(tuple(r) for r in crawl.season_seed_urls(log, 2001, 2002).collect())
    assert got == [("x1", 2001, BASE + "/leagues/x1_2001_games.html"), ("x1", 2002, BASE + "/leagues/x1_2002_games.html")]


def test_scanner_survives_odd_markup():
    # Made-up broken markup for the test.
    html = "<a href='/x'>x</a><![if !IE]><a href='/y'>y<!-- unclosed <div class=filter><a href=/z>"
    got = [href for _, href, _ in scan_anchors(html, "div", "filter")]
    assert got[:2] == ["/x", "/y"]


def _markup(draw_tree, depth=0):
    """Render a random element tree as HTML text (made up for the test)."""
    out = []
    for kind, payload, children in draw_tree:
        if kind == "a":
            out.append(f"<A HREF='{payload}'>x</A>" if payload.endswith("1") else f'<a href="{payload}">x</a>')
        elif kind == "anon":
            out.append("<a name='n'>y</a>")
        elif kind == "comment":
            out.append(f"<!-- <a href='{payload}'>hidden</a> -->")
        elif kind == "stray":
            out.append("</span>")
        else:
            tag, cls = payload
            attr = f' class="{cls}"' if cls is not None else ""
            out.append(f"<{tag}{attr}>{_markup(children, depth + 1)}</{tag}>")
    return "".join(out)


def _trees(max_depth=3):
    from hypothesis import strategies as st

    leaf = st.one_of(
        st.tuples(st.just("a"), st.sampled_from(["/p0", "/p1", "/q0", "/r1"]), st.just([])),
        st.tuples(st.just("anon"), st.just(""), st.just([])),
        st.tuples(st.just("comment"), st.just("/c"), st.just([])),
        st.tuples(st.just("stray"), st.just(""), st.just([])),
    )

    def extend(children):
        return st.tuples(
            st.just("el"),
            st.tuples(
                st.sampled_from(["div", "DIV", "span", "p"]),
                st.sampled_from([None, "filter", "wide filter", "filters", "x\tfilter", "Filter"]),
            ),
            st.lists(children, max_size=3),
        )

    return st.lists(st.recursive(leaf, extend, max_leaves=12), max_size=4)


def test_scoped_scan_matches_tree_walk():
    from hypothesis import given, settings

    @settings(max_examples=200, deadline=None)
    @given(_trees())
    def check(tree):
        html = _markup(tree)
        assert scan_anchors(html, "div", "filter") == brute_anchors(html)

    check()


def test_marked_sections_and_empty_links():
    from feedlens.functions.html_links import scan_anchors

    html = "<a href='/x'>x</a><![foo bar]><a href='/y'>y</a><a href>z</a><a>w</a>"
    assert [href for _, href, _ in scan_anchors(html)] == ["/x", "/y", "", None]
