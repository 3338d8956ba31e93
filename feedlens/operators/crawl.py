"""Crawl-frontier jobs over a fetch log and a page store.

The fetch log (`fetched_pages`) records every attempt to download a page of
the sports archive; the page store holds the pages saved so far, keyed by
(kind, file_name): kind 'standings' for month schedule pages and 'scores'
for box scores, file_name being the last segment of the page's URL.

The jobs resolve the log to one page per URL, extract links from season
index pages and stored schedule pages, and work out which pages remain to be
fetched or stored.  Link extraction is the only Python step: a standard
library HTML parser run per page inside `mapInPandas`; everything else is
joins and aggregates that Spark partitions by URL or file name.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import html_links, url_file_name
from feedlens.functions.html_links import scan_anchors
from feedlens.plans.workspace import written

# The parser helper travels to the Python workers inside the pickled task, so
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(html_links)

# Site the archive pages come from; links on its pages are relative to it.
BASE_URL = "https://hoops-archive.example"
# Seasons the crawl covers, first and last inclusive.
FIRST_SEASON = 1994
LAST_SEASON = 2023
# Seasons whose stored schedule pages are mined for box scores.
DEFAULT_YEARS = (1994, 1995, 2008, 2009, 2014, 2017)
# Substrings every box-score link contains.
BOXSCORE_NEEDLES = ("boxscore", ".html")
# Page store folders: month schedule pages and box scores.
STANDINGS = "standings"
SCORES = "scores"

# Anchors that a task holds before it passes them on, apart from those of one page.
ANCHORS_AT_ONCE = 10_000
ANCHOR_SCHEMA = "page_url string, pos int, href string, in_scope boolean"


def _quoted(text: str) -> str:
    """Java regex literal for a plain string."""
    return "\\Q" + text + "\\E"


def _ok_fetch() -> F.Column:
    return (F.col("status") == 200) & F.col("html").isNotNull() & (F.length("html") > 0)


def fetch_resolution(fetched: DataFrame) -> DataFrame:
    """One row per URL: attempts, status of the latest attempt (by fetched_at,
    then fetch_id), and the html of the latest successful non-empty fetch.

    Implemented as max() over structs ordered by (fetched_at, fetch_id), an
    aggregate that combines map-side, so a URL fetched many times never
    gathers its attempts in one place.
    """
    order = [F.col("fetched_at"), F.col("fetch_id")]
    last = F.max(F.struct(*order, F.col("status").alias("v")))
    good = F.max(F.when(_ok_fetch(), F.struct(*order, F.col("html").alias("v"))))
    return fetched.groupBy("url").agg(
        F.count("*").alias("attempts"), last.alias("last"), good.alias("good")
    ).select("url", "attempts", F.col("last.v").alias("last_status"), F.col("good.v").alias("html"))


def resolved_pages(fetched: DataFrame) -> DataFrame:
    """(url, html) of every URL that has a usable page."""
    return fetch_resolution(fetched).where(F.col("html").isNotNull()).select("url", "html")


def _anchor_batches(scope_tag: str | None, scope_class: str | None):
    def frame(anchors: list[tuple]) -> pd.DataFrame:
        urls, poss, hrefs, scoped = zip(*anchors) if anchors else ((), (), (), ())
        return pd.DataFrame(
            {
                "page_url": pd.Series(urls, dtype=object),
                "pos": pd.Series(poss, dtype="int32"),
                "href": pd.Series(hrefs, dtype=object),
                "in_scope": pd.Series(scoped, dtype=bool),
            }
        )

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors: list[tuple] = []
        for pdf in batches:
            for url, html in zip(pdf["page_url"], pdf["html"]):
                anchors += [(url, *anchor) for anchor in scan_anchors(html, scope_tag, scope_class)]
                if len(anchors) >= ANCHORS_AT_ONCE:
                    yield frame(anchors)
                    anchors = []
            del pdf  # its pages would stay in memory while the next ones are read
        yield frame(anchors)

    return run


def page_anchors(
    pages: DataFrame, scope_tag: str | None = None, scope_class: str | None = None
) -> DataFrame:
    """(page_url, pos, href, in_scope) for every anchor of every page.

    `pages` has columns page_url and html.  Pages are parsed independently in
    Python workers, batch by batch, so the work spreads over all partitions.
    """
    return pages.select("page_url", "html").mapInPandas(
        _anchor_batches(scope_tag, scope_class), ANCHOR_SCHEMA
    )


def extract_links(fetched: DataFrame) -> DataFrame:
    """Every anchor of every usable fetched page, in document order."""
    pages = resolved_pages(fetched).select(F.col("url").alias("page_url"), "html")
    return page_anchors(pages).select("page_url", "pos", "href")


def extract_scoped_links(fetched: DataFrame, tag: str = "div", css_class: str = "filter") -> DataFrame:
    """Anchors lying inside an element of `tag` whose class tokens include `css_class`."""
    pages = resolved_pages(fetched).select(F.col("url").alias("page_url"), "html")
    return (
        page_anchors(pages, tag, css_class)
        .where(F.col("in_scope"))
        .select("page_url", "pos", "href")
    )


def season_index_pattern(base: str = BASE_URL, league: str = ".+") -> str:
    return "^" + _quoted(base + "/leagues/") + "(" + league + ")_([0-9]{4})_games\\.html$"


def _absolute(links: DataFrame, base: str) -> DataFrame:
    url = F.concat(F.lit(base), F.col("href"))
    return links.select("page_url", "pos", url.alias("url")).withColumn("file_name", url_file_name("url"))


def schedule_links(
    fetched: DataFrame,
    base: str = BASE_URL,
    first: int | None = None,
    last: int | None = None,
    tag: str = "div",
    css_class: str = "filter",
) -> DataFrame:
    """Month schedule links on season index pages, made absolute.

    Only pages whose URL is a season index page (optionally of seasons
    first..last) are parsed; the URL test runs before the log is resolved.
    """
    pattern = season_index_pattern(base)
    pages = resolved_pages(fetched).where(F.col("url").rlike(pattern))
    if first is not None or last is not None:
        season = F.regexp_extract("url", pattern, 2).cast("int")
        lo = first if first is not None else -(10**9)
        hi = last if last is not None else 10**9
        pages = pages.where(season.between(lo, hi))
    anchors = page_anchors(pages.select(F.col("url").alias("page_url"), "html"), tag, css_class)
    return _absolute(anchors.where(F.col("in_scope") & F.col("href").isNotNull()), base)


def season_seed_urls(
    fetched: DataFrame, first: int = FIRST_SEASON, last: int = LAST_SEASON, base: str = BASE_URL
) -> DataFrame:
    """One season index URL per league found in the fetch log and per season
    in first..last.  Seasons are generated per league row with sequence(),
    not by joining leagues with a season table."""
    pattern = "^" + _quoted(base + "/leagues/") + "([A-Za-z0-9]+)_[0-9]{4}_games(-[a-z]+)?\\.html$"
    leagues = (
        fetched.where(F.col("url").rlike(pattern))
        .select(F.regexp_extract("url", pattern, 1).alias("league"))
        .distinct()
    )
    seasons = leagues.select("league", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("season"))
    url = F.concat(F.lit(base + "/leagues/"), F.col("league"), F.lit("_"), F.col("season").cast("string"), F.lit("_games.html"))
    return seasons.select("league", F.col("season").cast("int").alias("season"), url.alias("url"))


def contains_all(col: str, needles: Iterable[str]) -> F.Column:
    cond = F.col(col).isNotNull()
    for n in needles:
        cond = cond & F.col(col).contains(n)
    return cond


def contains_any(col: str, needles: Iterable[str]) -> F.Column:
    cond = F.lit(False)
    for n in needles:
        cond = cond | F.col(col).contains(n)
    return cond


def select_standings_pages(store: DataFrame, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """Stored schedule pages whose file name contains '.html' and one of the years."""
    return store.where(
        (F.col("kind") == STANDINGS)
        & F.col("file_name").contains(".html")
        & contains_any("file_name", [str(y) for y in years])
    )


def boxscore_links(
    store: DataFrame,
    base: str = BASE_URL,
    years: Iterable[int] = DEFAULT_YEARS,
    needles: Iterable[str] = BOXSCORE_NEEDLES,
) -> DataFrame:
    """Box-score links on the selected stored schedule pages, made absolute.

    Stored copies share their file name. They are dropped after parsing, so links
    are shuffled and no page text is.
    """
    named = F.concat_ws("\n", "file_name", "url")
    pages = select_standings_pages(store, years).select(named.alias("page_url"), "html")
    anchors = page_anchors(pages).where(contains_all("href", needles)).withColumn("page", F.split("page_url", "\n", 2))
    once = anchors.withColumn("file", F.col("page")[0]).dropDuplicates(["file", "pos"])
    return _absolute(once.withColumn("page_url", F.get("page", F.lit(1))), base)


def _frontier(links: DataFrame, store: DataFrame) -> DataFrame:
    """Links whose (kind, file_name) is not stored, smallest URL per file name.

    Stored keys are de-duplicated first (combined map-side), so a file stored
    many times never makes one join key heavy.
    """
    stored = store.select("kind", "file_name").distinct()
    return (
        links.join(stored, ["kind", "file_name"], "left_anti")
        .groupBy("kind", "file_name")
        .agg(F.min("url").alias("url"))
    )


def crawl_frontier(
    fetched: DataFrame,
    store: DataFrame,
    base: str = BASE_URL,
    years: Iterable[int] = DEFAULT_YEARS,
    needles: Iterable[str] = BOXSCORE_NEEDLES,
) -> DataFrame:
    """Pages the next crawl run must fetch: linked but not stored, per folder."""
    links = schedule_links(fetched, base).select(F.lit(STANDINGS).alias("kind"), "file_name", "url").unionByName(
        boxscore_links(store, base, years, needles).select(F.lit(SCORES).alias("kind"), "file_name", "url")
    )
    return _frontier(links, store)


def crawl_retry_list(
    fetched: DataFrame,
    store: DataFrame,
    base: str = BASE_URL,
    years: Iterable[int] = DEFAULT_YEARS,
    needles: Iterable[str] = BOXSCORE_NEEDLES,
) -> DataFrame:
    """Frontier pages with no successful fetch, with attempts and last status."""
    # Only whether a page was fetched matters here, so no page text is shuffled.
    resolution = fetched.groupBy("url").agg(
        F.count("*").alias("attempts"),
        F.max(F.struct("fetched_at", "fetch_id", "status"))["status"].alias("last_status"),
        F.max(_ok_fetch()).alias("fetched"),
    )
    return (
        crawl_frontier(fetched, store, base, years, needles)
        .join(resolution, "url", "left")
        .where(~F.coalesce("fetched", F.lit(False)))
        .select(
            "kind",
            "file_name",
            "url",
            F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
            "last_status",
        )
    )


def crawl_progress(store: DataFrame) -> DataFrame:
    """Distinct stored file names per folder (copies count once)."""
    return store.groupBy("kind").agg(F.count_distinct("file_name").alias("pages"))


def _pages_of(wanted: DataFrame, fetched: DataFrame) -> DataFrame:
    """The rows of `wanted` with the html of their url's latest successful fetch; urls
    without one drop out.

    Only pages of wanted urls are shuffled: the (small) list of these is written
    first, and Spark sends it to the log if its size allows.
    """
    wanted = written(wanted, "wanted-pages")
    log = fetched.join(wanted.select("url").distinct(), "url", "left_semi")
    return wanted.join(resolved_pages(log), "url")


def schedule_crawl_step(
    fetched: DataFrame,
    store: DataFrame,
    base: str = BASE_URL,
    first: int = FIRST_SEASON,
    last: int = LAST_SEASON,
) -> DataFrame:
    """New 'standings' rows: month schedule pages linked from season index
    pages of seasons first..last, not stored yet, that were fetched."""
    links = schedule_links(fetched, base, first, last).select(F.lit(STANDINGS).alias("kind"), "file_name", "url")
    candidates = _frontier(links, store.where(F.col("kind") == STANDINGS))
    return _pages_of(candidates, fetched).select("kind", "file_name", "url", "html")


def boxscore_crawl_step(
    fetched: DataFrame,
    store: DataFrame,
    base: str = BASE_URL,
    years: Iterable[int] = DEFAULT_YEARS,
    needles: Iterable[str] = BOXSCORE_NEEDLES,
) -> DataFrame:
    """New 'scores' rows: box scores linked from the selected stored schedule
    pages, not stored yet, that were fetched successfully."""
    links = boxscore_links(store, base, years, needles).select(F.lit(SCORES).alias("kind"), "file_name", "url")
    candidates = _frontier(links, store.where(F.col("kind") == SCORES))
    return _pages_of(candidates, fetched).select("kind", "file_name", "url", "html")


def page_store_repair(store: DataFrame, fetched: DataFrame) -> DataFrame:
    """The store with each file once. Files that a failed fetch left empty get their
    url's latest fetched page, and go if there is none, so that a crawl fetches
    them again: it never fetches a stored file.

    Only the text of files stored several times is shuffled, and that of pages
    that fill an empty file.
    """
    key = ["kind", "file_name"]
    full = store.where(F.length("html") > 0)
    repeated = written(full.groupBy(*key).count().where("count > 1").select(*key), "repeated-files")
    empty = store.where((F.length("html") == 0) & F.col("url").isNotNull()).select(*key, "url").distinct()
    return (
        full.join(repeated, key, "left_anti")
        .unionByName(full.join(repeated, key, "left_semi").dropDuplicates(key))
        .unionByName(_pages_of(empty, fetched))
        .select(*key, "url", "html")
    )


# Reference SQL (DuckDB dialect) for the jobs that need no HTML parsing.

FETCH_RESOLUTION_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM fetched_pages),
good AS (
  SELECT url, html, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM fetched_pages WHERE status = 200 AND html IS NOT NULL AND length(html) > 0)
SELECT r.url, c.attempts, r.status AS last_status, g.html
FROM ranked r
JOIN (SELECT url, count(*) AS attempts FROM fetched_pages GROUP BY url) c ON c.url = r.url
LEFT JOIN good g ON g.url = r.url AND g.rn = 1
WHERE r.rn = 1
"""

SEASON_SEED_URLS_SQL = """
WITH leagues AS (
  SELECT DISTINCT regexp_extract(url,
    '^https://hoops-archive\\.example/leagues/([A-Za-z0-9]+)_[0-9]{{4}}_games(-[a-z]+)?\\.html$', 1) AS league
  FROM fetched_pages
  WHERE regexp_matches(url,
    '^https://hoops-archive\\.example/leagues/([A-Za-z0-9]+)_[0-9]{{4}}_games(-[a-z]+)?\\.html$'))
SELECT league, CAST(season AS INTEGER) AS season,
       'https://hoops-archive.example/leagues/' || league || '_' || CAST(season AS VARCHAR) || '_games.html' AS url
FROM leagues, (SELECT unnest(range({first}, {last} + 1)) AS season)
"""

SELECT_STANDINGS_PAGES_SQL = """
SELECT * FROM page_store
WHERE kind = 'standings' AND contains(file_name, '.html')
  AND (contains(file_name, '1994') OR contains(file_name, '1995') OR contains(file_name, '2008')
       OR contains(file_name, '2009') OR contains(file_name, '2014') OR contains(file_name, '2017'))
"""

CRAWL_PROGRESS_SQL = """
SELECT kind, count(DISTINCT file_name) AS pages FROM page_store GROUP BY kind
"""

PAGE_STORE_REPAIR_SQL = """
WITH stored AS (SELECT DISTINCT kind, file_name, url, html FROM page_store),
good AS (
  SELECT url, arg_max(html, (fetched_at, fetch_id)) AS html FROM fetched_pages
  WHERE status = 200 AND length(html) > 0 GROUP BY url)
SELECT s.kind, s.file_name, s.url, CASE WHEN s.html = '' THEN g.html ELSE s.html END AS html
FROM stored s LEFT JOIN good g ON g.url = s.url
WHERE s.html <> '' OR g.html IS NOT NULL
"""
