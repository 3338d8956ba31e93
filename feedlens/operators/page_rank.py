"""Importance of pages, from the links between them.

A page is important if important pages link to it (PageRank): a reader follows a
random link of the current page with probability `damping`, and otherwise, or where
there is none, goes on at any page. Pages that were never fetched are ranked too, so a
crawler can fetch the most important ones first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.operators.crawl import extract_links
from feedlens.plans.workspace import written


def link_target(page_url: Column, href: Column) -> Column:
    """The absolute URL of a link without its fragment; null if it leads to no other
    page. Dot segments (`../`) stay as they are."""
    href = F.regexp_replace(F.trim(href), "#.*$", "")
    site = F.regexp_extract(page_url, "^[A-Za-z]+://[^/?#]*", 0)
    folder = F.regexp_extract(page_url, "^[A-Za-z]+://[^/?#]*(/([^?#]*/)?)?", 0)
    return (
        F.when(href == "", None)
        .when(href.rlike("^(?i)https?://"), href)
        .when(href.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), None)
        .when(href.startswith("//"), F.concat(F.regexp_extract(page_url, "^[A-Za-z]+:", 0), href))
        .when(href.startswith("/"), F.concat(site, href))
        .otherwise(F.concat(F.when(folder == site, F.concat(site, F.lit("/"))).otherwise(folder), href))
    )


def page_links(fetched: DataFrame) -> DataFrame:
    """(source, target): which page links to which other, each pair once."""
    target = link_target(F.col("page_url"), F.col("href"))
    return (
        extract_links(fetched).select(F.col("page_url").alias("source"), target.alias("target"))
        .where(F.col("source") != F.col("target")).distinct()
    )


def page_importance(fetched: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """(url, fetched, links_in, importance) for every page that was fetched or is
    linked to; importances add up to 1.

    Every page starts with the same weight and passes on what reaches it, until less
    than `tolerance` of all weight is still moving. A page without links passes nothing
    on: dividing by the sum at the end has the same effect as spreading its weight
    over all pages. Such pages, by far the most, are therefore left out of the turns.
    Weights are summed per page before the shuffle, however many links lead to one.
    """
    links = written(page_links(fetched), "page-links")
    passed = links.groupBy("source").agg((F.lit(damping) / F.count("*")).alias("share"))
    links = written(links.join(passed, "source"), "weighted-links")
    sources = passed.select("source")
    between = written(links.join(sources.withColumnRenamed("source", "target"), "target", "left_semi"), "links-between-sources")

    def reached(along: DataFrame, weight: DataFrame, column: str) -> DataFrame:
        return along.join(weight, "source").groupBy("target").agg(F.sum(F.col("share") * F.col(column)).alias("moving"))

    weight = written(sources.select("source", F.lit(1.0).alias("total"), F.lit(1.0).alias("moving")), "page-weights")
    while True:
        total, moving = weight.agg(F.sum("total"), F.sum("moving")).first()
        if not total or moving <= tolerance * total:
            break
        gain = reached(between, weight, "moving").withColumnRenamed("target", "source")
        weight = written(
            weight.drop("moving").join(gain, "source", "left").withColumn("moving", F.coalesce("moving", F.lit(0.0)))
            .select("source", (F.col("total") + F.col("moving")).alias("total"), "moving"),
            "page-weights",
        )

    usable = (F.col("status") == 200) & (F.length("html") > 0)
    pages = fetched.where(F.col("url").isNotNull()).groupBy("url").agg(F.max(F.coalesce(usable, F.lit(False))).alias("fetched"))
    linked = links.groupBy(F.col("target").alias("url")).agg(F.count("*").alias("links_in"))
    weighed = written(
        pages.join(linked, "url", "full")
        .join(reached(links, weight, "total").withColumnRenamed("target", "url"), "url", "left")
        .select(
            "url", F.coalesce("fetched", F.lit(False)).alias("fetched"), F.coalesce("links_in", F.lit(0)).cast("bigint").alias("links_in"),
            (1 + F.coalesce("moving", F.lit(0.0))).alias("weight"),
        ),
        "page-importance",
    )
    whole = weighed.agg(F.sum("weight")).first()[0]
    return weighed.select("url", "fetched", "links_in", (F.col("weight") / F.lit(whole)).alias("importance"))
