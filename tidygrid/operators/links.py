"""Links of stored listing pages and walks along their "next" links.

Pages are parsed inside the JVM: comments and scripts are removed, every
opening ``<a>`` tag is taken in document order, and its ``href`` is decoded
and resolved against the page URL. A listing is a chain of pages; walking it
is done by pointer doubling (jump tables of 1, 2, 4, ... steps), so a walk of
n pages costs about log2(n) joins instead of n.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidygrid.functions.urls import (ANCHOR_TAG, attribute_value, attributes_of, decode_amp, has_attribute,
                                     resolve_url, strip_comments_and_scripts, url_file_name)
from tidygrid.session import materialize

NEXT_CLASS = "page-link"
NEXT_REL = "next"
DOWNLOAD_TOKEN = "download"


def extract_links(pages: DataFrame) -> DataFrame:
    """(page_id, pos, url, rel, css_class): one row per anchor with an href,
    ``pos`` counting only such anchors, ``url`` absolute."""
    tags = F.regexp_extract_all(strip_comments_and_scripts("html"), F.lit(ANCHOR_TAG), 0)
    with_href = F.filter(F.transform(tags, attributes_of), lambda attributes: has_attribute(attributes, "href"))
    exploded = pages.select("page_id", "url", F.posexplode(with_href).alias("pos", "tag"))
    href = F.regexp_replace(decode_amp(attribute_value("tag", "href")), r"^[ \t\r\n\f]+|[ \t\r\n\f]+$", "")
    return exploded.select(
        "page_id", F.col("pos").cast("int").alias("pos"),
        resolve_url(href, F.col("url")).alias("url"),
        attribute_value("tag", "rel").alias("rel"),
        attribute_value("tag", "class").alias("css_class"))


def filter_download_links(links: DataFrame, token: str = DOWNLOAD_TOKEN) -> DataFrame:
    """Links whose absolute URL contains ``token``, case-sensitively."""
    return links.filter(F.col("url").contains(token))


def with_file_names(links: DataFrame) -> DataFrame:
    return links.withColumn("file_name", url_file_name("url"))


def next_page_links(links: DataFrame) -> DataFrame:
    """(page_id, next_url): the first anchor whose class is exactly
    ``page-link`` and whose rel is ``next``."""
    nxt = links.filter((F.col("css_class") == NEXT_CLASS) & (F.col("rel") == NEXT_REL))
    return nxt.groupBy("page_id").agg(F.min_by("url", "pos").alias("next_url"))


def page_edges(pages: DataFrame, links: DataFrame) -> DataFrame:
    """(src, dst) page ids: each page's next link matched to the stored page
    with that URL (the smallest page_id if a URL is stored twice)."""
    by_url = pages.groupBy("url").agg(F.min("page_id").alias("dst"))
    return (next_page_links(links)
            .join(by_url, F.col("next_url") == F.col("url"))
            .select(F.col("page_id").alias("src"), "dst"))


def follow_next_pages(edges: DataFrame, starts: DataFrame, max_cap: int) -> DataFrame:
    """Walk ``edges`` from each start: (seed_id, page_no, page_id).

    ``starts`` holds (seed_id, page_id, cap); page_no 1 is the start page and
    a walk stops when a page has no next page or after ``cap`` pages. Cycles
    are not detected, so a page can recur at several page_no.

    Step k of a walk is found from jump tables J_j (page -> page 2^j steps
    on), applying J_j for each bit j set in k. Each table is one self join
    of the previous one, materialized so the plans stay small.
    """
    levels = max(1, math.ceil(math.log2(max(max_cap, 2))))
    jumps = [materialize(edges.select("src", "dst"))]
    for _ in range(1, levels):
        prev = jumps[-1]
        a = prev.select(F.col("src"), F.col("dst").alias("_mid"))
        b = prev.select(F.col("src").alias("_mid"), F.col("dst"))
        jumps.append(materialize(a.join(b, "_mid").select("src", "dst")))

    walk = starts.select("seed_id", F.col("page_id").alias("_cur"),
                         F.explode(F.sequence(F.lit(0), F.col("cap") - 1)).alias("_k"))
    for j, jump in enumerate(jumps):
        bit = F.shiftright(F.col("_k"), j).bitwiseAND(1) == 1
        walk = (walk.join(jump.withColumnRenamed("src", "_cur"), "_cur", "left")
                .filter(~bit | F.col("dst").isNotNull())
                .withColumn("_cur", F.when(bit, F.col("dst")).otherwise(F.col("_cur")))
                .drop("dst"))
    return walk.select("seed_id", (F.col("_k") + 1).cast("int").alias("page_no"), F.col("_cur").alias("page_id"))


def link_file_names(links: DataFrame) -> DataFrame:
    return with_file_names(filter_download_links(links)).select("page_id", "pos", "url", "file_name")
