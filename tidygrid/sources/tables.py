"""Loading the archive's tables from a folder of Parquet files.

Every job reads its inputs through these helpers, so the scan stays a plain
Parquet scan: Catalyst prunes columns and pushes the sheet/row/col filters
that the jobs apply straight into the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Table names of a report archive folder, as the jobs read them.
CELLS = "report_cells"
SHEETS = "report_sheets"
WORKBOOKS = "workbook_files"
ARCHIVE = "archive_files"
PAGES = "listing_pages"
SEEDS = "listing_seeds"
OVERRIDES = "name_overrides"
REGISTRY_LINES = "registry_lines"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CELLS)


def sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SHEETS)


def archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ARCHIVE)


def listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PAGES)


def listing_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SEEDS)


def name_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, OVERRIDES)


def registry_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REGISTRY_LINES)


def workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WORKBOOKS)
