"""Download manifests from stored listing pages.

The report site lists daily reports 30 to a page, newest first, and monthly
reports as PDF links; pages are chained by a "next" link. These jobs walk the
stored chains from each seed page and list what a crawler would fetch. They
fetch nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidygrid.functions.dates import ymd_name_date
from tidygrid.functions.names import folder_of, listing_of, zone_of
from tidygrid.operators import links as L
from tidygrid.operators.joins import new_downloads
from tidygrid.plans.naming import file_days
from tidygrid.session import materialize
from tidygrid.sources import tables

# Page caps of a walk: the daily crawl handles 131 pages, the monthly one 132.
DAILY_MAX_PAGES = 131
MONTHLY_MAX_PAGES = 132
CAPS = {"daily": DAILY_MAX_PAGES, "monthly": MONTHLY_MAX_PAGES}


def page_walk(pages: DataFrame, seeds: DataFrame, caps: dict[str, int] = CAPS,
              links: DataFrame | None = None) -> DataFrame:
    """(seed_id, page_no, page_id) along each seed's chain, up to its cap;
    ``links`` are the pages' links where they are at hand already."""
    links = L.extract_links(pages) if links is None else links
    edges = L.page_edges(pages, links)
    cap = F.lit(None).cast("int")
    for listing, n in caps.items():
        cap = F.when(F.col("listing") == listing, F.lit(n)).otherwise(cap)
    by_url = pages.groupBy("url").agg(F.min("page_id").alias("page_id"))
    starts = (seeds.withColumn("cap", cap).filter(F.col("cap").isNotNull())
              .join(by_url, "url").select("seed_id", "page_id", "cap"))
    return L.follow_next_pages(edges, starts, max(caps.values()))


def walk_links(pages: DataFrame, seeds: DataFrame, listing: str, max_pages: int) -> DataFrame:
    chosen = seeds.filter(F.col("listing") == listing)
    links = materialize(L.extract_links(pages))  # each page is parsed once, for the walk and for its files
    walk = page_walk(pages, chosen, {listing: max_pages}, links)
    dl = L.link_file_names(links)
    return (walk.join(dl, "page_id")
            .join(chosen.select("seed_id", "archive", "listing"), "seed_id")
            .select("seed_id", "archive", "listing", "page_no", "pos", "url", "file_name"))


def daily_download_manifest(pages: DataFrame, seeds: DataFrame, files: DataFrame,
                            max_pages: int = DAILY_MAX_PAGES) -> DataFrame:
    """Daily report links still to fetch: names neither held in the seed's
    zone folder nor listed earlier on the walk (first by page_no, then pos)."""
    links = walk_links(pages, seeds, "daily", max_pages)
    held = (files.select(zone_of(folder_of("path")).alias("archive"),
                         listing_of(folder_of("path")).alias("listing"), "file_name")
            .join(seeds.select("seed_id", "archive", "listing"), ["archive", "listing"]))
    fresh = new_downloads(links.select("seed_id", "page_no", "pos", "url", "file_name"),
                          held.select("seed_id", "file_name"), scope=["seed_id"], order=["page_no", "pos"])
    return fresh.select("seed_id", "page_no", "pos", "url", "file_name")


def monthly_download_manifest(pages: DataFrame, seeds: DataFrame,
                              max_pages: int = MONTHLY_MAX_PAGES) -> DataFrame:
    """Every download link on every visit of the monthly walks, repeats kept."""
    return walk_links(pages, seeds, "monthly", max_pages).select("seed_id", "page_no", "pos", "url", "file_name")


def listing_gaps_vs_archive(pages: DataFrame, seeds: DataFrame, files: DataFrame) -> DataFrame:
    """Report days the site lists for a zone that its folder has no file for."""
    manifest = daily_download_manifest(pages, seeds, files)
    listed = (manifest.join(seeds.select("seed_id", "archive", "listing"), "seed_id")
              .select("archive", "listing", ymd_name_date("file_name").alias("report_date"))
              .filter(F.col("report_date").isNotNull()))
    days = file_days(files).filter(F.col("day").isNotNull())
    present = days.select(zone_of("folder").alias("archive"), listing_of("folder").alias("listing"),
                          F.col("day").alias("report_date"))
    return (listed.join(present, ["archive", "listing", "report_date"], "left_anti")
            .select("archive", "report_date").distinct())


# Jobs over a folder of tables -------------------------------------------------

def extract_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.extract_links(tables.listing_pages(spark, data_dir))


def download_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.filter_download_links(extract_links_job(spark, data_dir)).select("page_id", "pos", "url")


def next_page_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.next_page_links(extract_links_job(spark, data_dir))


def url_file_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.link_file_names(extract_links_job(spark, data_dir)).select("page_id", "pos", "file_name")


def page_walk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_walk(tables.listing_pages(spark, data_dir), tables.listing_seeds(spark, data_dir))


def daily_download_manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_download_manifest(tables.listing_pages(spark, data_dir), tables.listing_seeds(spark, data_dir),
                                   tables.archive_files(spark, data_dir))


def monthly_download_manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_download_manifest(tables.listing_pages(spark, data_dir), tables.listing_seeds(spark, data_dir))


def listing_gaps_vs_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_gaps_vs_archive(tables.listing_pages(spark, data_dir), tables.listing_seeds(spark, data_dir),
                                   tables.archive_files(spark, data_dir))


def new_downloads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of the daily walks whose file is neither held nor listed
    earlier: the daily manifest, under the name of the check it answers."""
    return daily_download_manifest_job(spark, data_dir)
