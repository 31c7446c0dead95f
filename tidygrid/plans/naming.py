"""Archive audits on file names: the rename plan, coverage of report days,
and the name filters the extraction jobs apply before reading a report.

Nothing here touches a file: the rename plan is a table of actions, and the
caller decides what to do with it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidygrid.functions.dates import dmy_name_date, name_prefix_date, ymd_name_date, ymd_shape
from tidygrid.functions.names import (canonical_file_name, folder_of, has_extension, is_canonical_name,
                                      is_duplicate_copy, normalize_report_label, original_of_copy)
from tidygrid.operators.joins import apply_name_overrides
from tidygrid.operators.windows import contested_targets, resolve_name_collisions
from tidygrid.sources import tables

# Folder listed by the listing job when none is given.
DEFAULT_LISTING_FOLDER = "/data/reports/zone00a/daily/"
DEFAULT_EXTENSIONS = (".xls", ".xlsm")
DEFAULT_START = "2019-01-01"
LATE_AFTER_DAYS = 7
# Parts that the cells of every report are dealt into when they are compared.
CELL_PARTS = 32


def resolve_overrides(overrides: DataFrame) -> DataFrame:
    """Effective override per exact file name: the highest entry_no wins."""
    return (overrides.groupBy("file_name")
            .agg(F.max_by("target_name", "entry_no").alias("target_name")))


def archive_listing(files: DataFrame, folder: str = DEFAULT_LISTING_FOLDER) -> DataFrame:
    """Entries of one folder, without recursion (hidden, lock and empty
    files included)."""
    f = folder if folder.endswith("/") else folder + "/"
    inside = F.col("path").startswith(f) & ~F.substring(F.col("path"), len(f) + 1, 1 << 30).contains("/")
    return files.filter(inside).select("path", "file_name", "length")


def filter_by_extension(files: DataFrame, exts: Sequence[str] = DEFAULT_EXTENSIONS) -> DataFrame:
    return files.filter(has_extension("file_name", exts))


def filter_from_date(files: DataFrame, start: str = DEFAULT_START) -> tuple[DataFrame, DataFrame]:
    """Files whose name starts with a date on or after ``start``, and the
    files whose name carries no readable date (the job's rejects)."""
    d = files.withColumn("name_date", name_prefix_date("file_name"))
    kept = d.filter(F.col("name_date") >= F.lit(start).cast("date")).select("path", "file_name", "name_date")
    rejects = d.filter(F.col("name_date").isNull()).select(
        "path", "file_name", F.lit("bad_name_date").alias("reason"))
    return kept, rejects


def _plan_base(files: DataFrame, overrides: DataFrame) -> DataFrame:
    # The override list is small and fixed; the planner broadcasts it from its
    # measured size, and would shuffle it if it ever grew past the threshold.
    ov = resolve_overrides(overrides)
    d = (apply_name_overrides(files.select("path", "file_name"), ov, out="_ov")
         .withColumn("folder", folder_of("path"))
         .withColumn("_date", dmy_name_date("file_name")))
    base = (F.when(is_canonical_name("file_name"), F.lit("keep"))
            .when(F.col("_ov").isNotNull(), F.lit("override"))
            .when(is_duplicate_copy("file_name"), F.lit("duplicate"))
            .when(F.col("_date").isNotNull(), F.lit("rename"))
            .otherwise(F.lit("unparsed")))
    target = (F.when(base == "override", F.col("_ov"))
              .when(base == "rename", canonical_file_name("_date", "file_name")))
    return d.select("path", "file_name", "folder", base.alias("base_action"), target.alias("target_name"))


def _contested(base: DataFrame, files: DataFrame) -> DataFrame:
    claims = base.filter(F.col("base_action").isin("override", "rename"))
    existing = files.select(folder_of("path").alias("folder"), "file_name")
    return contested_targets(claims, existing, scope="folder", target="target_name",
                             existing_name="file_name")


def rename_plan(files: DataFrame, overrides: DataFrame) -> DataFrame:
    """One action per file: keep, override, duplicate, rename, collision or
    unparsed, with the standard name where one applies.

    Checks run in that order and the first that applies wins. A target that
    is already a file in the folder turns every claimant into a collision; of
    several claimants of a free one, the smallest name gets it. Collisions
    keep the target they wanted.
    """
    base = _plan_base(files, overrides)
    existing = files.select(folder_of("path").alias("folder"), "file_name")
    claims = base.filter(F.col("base_action").isin("override", "rename"))
    judged = resolve_name_collisions(claims, existing, scope="folder", target="target_name",
                                     existing_name="file_name", out="_hit")
    action = F.when(F.col("_hit"), F.lit("collision")).otherwise(F.col("base_action"))
    others = base.filter(~F.col("base_action").isin("override", "rename"))
    return (judged.select("path", "file_name", action.alias("action"), "target_name")
            .unionByName(others.select("path", "file_name", F.col("base_action").alias("action"), "target_name")))


def rename_collisions(files: DataFrame, overrides: DataFrame) -> DataFrame:
    """Claimants whose standard name is already taken or claimed twice."""
    base = _plan_base(files, overrides).filter(F.col("base_action").isin("override", "rename"))
    contested = _contested(base, files)
    return base.join(contested, ["folder", "target_name"], "left_semi").select("path", "target_name")


def file_days(files: DataFrame) -> DataFrame:
    """(folder, path, file_name, day, shape) with the year-first day of each name."""
    return files.select(folder_of("path").alias("folder"), "path", "file_name",
                        ymd_name_date("file_name").alias("day"), ymd_shape("file_name").alias("shape"))


def date_span(days: DataFrame, date_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Earliest and latest date per group; groups without a date give no row."""
    return (days.filter(F.col(date_col).isNotNull()).groupBy(*by)
            .agg(F.min(date_col).alias("start_date"), F.max(date_col).alias("end_date")))


def missing_dates(days: DataFrame, date_col: str, by: Sequence[str]) -> DataFrame:
    """Calendar days strictly between each group's first and last date that
    no row has. The calendar is generated per group with ``sequence`` and
    matched with an anti join, so its size follows the span, not the rows."""
    span = date_span(days, date_col, by).filter(F.datediff("end_date", "start_date") > 1)
    calendar = span.select(*by, F.explode(F.sequence(F.date_add("start_date", 1),
                                                     F.date_sub("end_date", 1))).alias("missing_date"))
    present = days.filter(F.col(date_col).isNotNull()).select(*by, F.col(date_col).alias("missing_date")).distinct()
    return calendar.join(present, [*by, "missing_date"], "left_anti")


def coverage_report(files: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """First and last day, missing days and impossible-date files of every
    folder: (span, missing, rejects)."""
    return coverage_span(files), coverage_missing_days(files), coverage_rejects(files)


def coverage_span(files: DataFrame) -> DataFrame:
    return date_span(file_days(files), "day", ["folder"]).select("folder", "start_date", "end_date")


def coverage_missing_days(files: DataFrame) -> DataFrame:
    return missing_dates(file_days(files), "day", ["folder"]).select("folder", "missing_date")


def coverage_rejects(files: DataFrame) -> DataFrame:
    d = file_days(files)
    return (d.filter(F.col("shape") & F.col("day").isNull())
            .select("path", "file_name", F.lit("invalid_date").alias("reason")))


def late_downloads(files: DataFrame, after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Files fetched more than ``after_days`` whole days after their report day.
    Whole days from midnight of the report day, floored, equal the calendar
    day difference of the download day."""
    d = files.select("path", ymd_name_date("file_name").alias("report_date"), "modified_at")
    lag = F.datediff(F.to_date("modified_at"), F.col("report_date"))
    return (d.filter(F.col("report_date").isNotNull())
            .select("path", "report_date", lag.cast("int").alias("lag_days"))
            .filter(F.col("lag_days") > after_days))


def duplicate_copy_verification(files: DataFrame, cells: DataFrame) -> DataFrame:
    """For each numbered copy: its original's path, whether the original is in
    the archive, and whether both decode to the same set of cells.

    Cell sets are compared by fingerprint: the count of distinct cells and
    two order-independent sums of 64- and 32-bit cell hashes. Only the
    copies' and originals' cells are fingerprinted (a semi join first). Each
    report's cells are dealt into ``CELL_PARTS`` parts by their hash, so that a
    report with very many cells doesn't meet in one task.
    """
    copies = (files.filter(is_duplicate_copy("file_name"))
              .select("path", F.concat(folder_of("path"), original_of_copy("file_name")).alias("original_path")))
    held = files.select(F.col("path").alias("original_path"), F.lit(True).alias("has_original"))
    pairs = copies.join(held, "original_path", "left").fillna(False, ["has_original"])
    wanted = (pairs.select("path").unionByName(pairs.select(F.col("original_path").alias("path"))).distinct())
    cell_cols = ["sheet", "row", "col", "text", "num", "ts"]
    hashed = (cells.select("path", F.xxhash64(*cell_cols).alias("h64"), F.hash(*cell_cols).alias("h32"))
              .withColumn("part", F.pmod("h32", F.lit(CELL_PARTS))))
    parts = wanted.select("path", F.explode(F.sequence(F.lit(0), F.lit(CELL_PARTS - 1))).alias("part"))
    fp = (hashed.join(parts, ["path", "part"], "left_semi").distinct().groupBy("path")
          .agg(F.count(F.lit(1)).alias("n"),
               F.sum(F.col("h64").cast("decimal(38,0)")).alias("h64"),
               F.sum(F.col("h32").cast("decimal(38,0)")).alias("h32")))
    a = fp.select("path", F.struct("n", "h64", "h32").alias("fa"))
    b = fp.select(F.col("path").alias("original_path"), F.struct("n", "h64", "h32").alias("fb"))
    out = pairs.join(a, "path", "left").join(b, "original_path", "left")
    same = F.when(F.col("fa").isNotNull() & F.col("fb").isNotNull(), F.col("fa") == F.col("fb"))
    return out.select("path", "original_path", "has_original", same.alias("same_cells"))


# Jobs over a folder of tables -------------------------------------------------

def _files(spark, data_dir):
    return tables.archive_files(spark, data_dir)


def rename_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rename_plan(_files(spark, data_dir), tables.name_overrides(spark, data_dir))


def rename_collisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rename_collisions(_files(spark, data_dir), tables.name_overrides(spark, data_dir))


def name_overrides_resolved_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_overrides(tables.name_overrides(spark, data_dir))


def coverage_span_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage_span(_files(spark, data_dir))


def coverage_missing_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage_missing_days(_files(spark, data_dir))


def coverage_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage_rejects(_files(spark, data_dir))


def archive_listing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive_listing(_files(spark, data_dir))


def report_files_by_extension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_by_extension(_files(spark, data_dir)).select("path", "file_name")


def files_from_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_from_date(_files(spark, data_dir))[0]


def canonical_name_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _files(spark, data_dir).select("path", is_canonical_name("file_name").alias("is_canonical"))


def duplicate_copy_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _files(spark, data_dir).select("path", is_duplicate_copy("file_name").alias("is_duplicate"))


def normalized_report_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _files(spark, data_dir).select("path", normalize_report_label("file_name").alias("normalized_name"))


def dmy_name_dates(files: DataFrame) -> DataFrame:
    """(path, file_name, name_date) of files whose name isn't standard yet and holds a day-first date."""
    return (files.filter(~is_canonical_name("file_name"))
            .select("path", "file_name", dmy_name_date("file_name").alias("name_date"))
            .filter(F.col("name_date").isNotNull()))


def dmy_name_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dmy_name_dates(_files(spark, data_dir)).select("path", "name_date")


def ymd_name_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _files(spark, data_dir).select("path", ymd_name_date("file_name").alias("name_date"))


def canonical_target_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dmy_name_dates(_files(spark, data_dir)).select("path", canonical_file_name("name_date", "file_name").alias("target_name"))


def late_downloads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_downloads(_files(spark, data_dir))


def duplicate_copy_verification_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_copy_verification(_files(spark, data_dir), tables.cells(spark, data_dir))
