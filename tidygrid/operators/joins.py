"""Joins the jobs' lookups amount to: dating rows, overriding names and
keeping only downloads not yet held."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_report_date(rows: DataFrame, dates: DataFrame, labels: DataFrame | None = None,
                       *, on_invalid: str = "reject") -> tuple[DataFrame, DataFrame]:
    """Stamp every row with its report's date: ``rows`` (path, ...) joined
    with ``dates`` (path, date).

    ``labels`` (path) lists the reports that carry a date label. A labelled
    report without a readable date is rejected (``on_invalid="reject"``) or
    kept with a null date (``"keep"``); reports without a label keep their
    rows with a null date. Returns (dated rows, rejected paths).
    """
    dated = rows.join(dates.select("path", "date"), "path", "left")
    if labels is None or on_invalid == "keep":
        return dated, dated.select("path").limit(0)
    bad = (labels.select("path").join(dates.filter(F.col("date").isNotNull()).select("path"),
                                      "path", "left_anti"))
    return dated.join(bad, "path", "left_anti"), bad


def apply_name_overrides(files: DataFrame, overrides: DataFrame, out: str = "override_name") -> DataFrame:
    """Each file with its exact-name override (null when none). ``overrides``
    holds (file_name, target_name) with one row per name."""
    return files.join(overrides.select("file_name", F.col("target_name").alias(out)), "file_name", "left")


def new_downloads(links: DataFrame, held: DataFrame, *, scope: list[str], order: list[str]) -> DataFrame:
    """Links whose ``file_name`` is not held within its ``scope`` and is not a
    repeat of an earlier link there (first by ``order``).

    ``held`` holds (<scope>, file_name). The repeat check is an aggregation
    (``min`` of the ordering struct), so a name repeated on many pages costs
    a combined aggregate, not a window over all its copies.
    """
    fresh = links.join(held.select(*scope, "file_name").distinct(), [*scope, "file_name"], "left_anti")
    rest = [c for c in links.columns if c not in (*scope, "file_name", *order)]
    first = (fresh.groupBy(*scope, "file_name")
             .agg(F.min(F.struct(*order, *rest)).alias("_f")))
    return first.select(*scope, "file_name", *[F.col(f"_f.{c}").alias(c) for c in [*order, *rest]])
