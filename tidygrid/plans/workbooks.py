"""Jobs that start from stored workbook bytes instead of decoded cells.

The decode runs once per job and is materialized (reliable checkpoint when
the cluster names a checkpoint folder), because cells and sheet extents are
both read from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidygrid.functions.names import file_name_of, has_extension
from tidygrid.operators.rejects import collect_rejects
from tidygrid.plans import area, generation, registry
from tidygrid.session import materialize
from tidygrid.sources import tables
from tidygrid.sources.csv import write_csv
from tidygrid.sources.files import list_folders, scan_report_files
from tidygrid.sources.workbooks import decode_workbooks, split_decoded


def decoded_tables(files: DataFrame, sheet_names=("Forecast", "YesterdayGen")):
    """(cells, sheets, rejects) of stored workbooks, decoded in one pass."""
    return split_decoded(materialize(decode_workbooks(files, sheet_names)))


def workbook_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded_tables(tables.workbook_files(spark, data_dir))[0]


def workbook_sheet_extents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded_tables(tables.workbook_files(spark, data_dir))[1]


def workbook_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded_tables(tables.workbook_files(spark, data_dir))[2]


def _decode_rejects(job: str, rejects: DataFrame) -> DataFrame:
    return rejects.select(F.lit(job).alias("job"), "path", F.lit("decode").alias("stage"), "reason")


def area_demand_supply_from_workbooks(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(table, rejects) of the area job over workbook files; only names that the job considers are opened."""
    cells, sheets, bad = decoded_tables(files.filter(area.considered(file_name_of("path"))), (area.FORECAST,))
    table, rejects = area.area_demand_supply(cells, sheets)
    return table, collect_rejects(_decode_rejects("area_demand_supply", bad), rejects)


def plant_generation_from_workbooks(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(table, rejects) of the generation job over workbook files; only names that the job considers are opened."""
    cells, sheets, bad = decoded_tables(files.filter(generation.considered(file_name_of("path"))), (generation.GENERATION_SHEET,))
    table, rejects = generation.plant_generation(cells, sheets)
    return table, collect_rejects(_decode_rejects("plant_generation", bad), rejects, generation.name_rejects(files))


def readable_reports(files: DataFrame) -> DataFrame:
    """(path, length, cells, reason) per report file: how many cells of the report sheets it holds, or why it can't be decoded."""
    decoded = materialize(decode_workbooks(files))
    reason = F.max(F.when(F.col("kind") == "reject", F.col("reason")))
    found = decoded.groupBy("path").agg(reason.alias("reason"), F.count(F.when(F.col("kind") == "cell", 1)).alias("found"))
    return (files.select("path", "length").join(found, "path", "left")
            .select("path", "length", F.when(F.col("reason").isNull(), F.coalesce("found", F.lit(0))).otherwise(0).cast("long").alias("cells"), "reason"))


def report_folder_to_tables(spark: SparkSession, folders: Sequence[str], out_dir: str) -> DataFrame:
    """From folders of report workbooks to written tables, in one call.

    Writes below ``out_dir``, as CSV folders with a header that replace earlier
    output: ``area_demand_supply``, ``plant_generation``, ``plant_registry``,
    ``plant_first_seen_log`` (which report introduced each plant) and
    ``rejects`` (files skipped per job, with the reason). Files are chosen by
    name before any is opened, and each is decoded once for all tables. A file
    that can't be decoded is listed and never ends the run.

    Returns the number of rows that each table took from each file of the
    folders: (path, area_rows, generation_rows, registry_rows).
    """
    files = scan_report_files(spark, folders)
    cells, sheets, bad = decoded_tables(files)
    area_rows, area_rejects = area.area_demand_supply(cells, sheets)
    generation_rows, generation_rejects = generation.plant_generation(cells, sheets)
    found = {"area": materialize(area_rows), "generation": materialize(generation_rows),
             "registry": materialize(registry.plant_registry_sources(cells, sheets))}
    base = out_dir.rstrip("/")
    write_csv(found["area"], f"{base}/area_demand_supply")
    write_csv(found["generation"], f"{base}/plant_generation")
    write_csv(found["registry"].select(*registry.REGISTRY_COLUMNS), f"{base}/plant_registry")
    write_csv(found["registry"].select("file_name", "power_station"), f"{base}/plant_first_seen_log")
    considered = {"area_demand_supply": area.considered("file_name"), "plant_generation": generation.considered("file_name"),
                  "plant_registry": has_extension("file_name", registry.REGISTRY_EXTENSIONS)}
    undecodable = bad.withColumn("file_name", file_name_of("path"))
    write_csv(collect_rejects(area_rejects, generation_rejects, generation.name_rejects(files),
                              *[_decode_rejects(job, undecodable.filter(rule)) for job, rule in considered.items()]), f"{base}/rejects")
    counts = list_folders(spark, folders).select("path")
    for name, rows in found.items():
        counts = counts.join(rows.groupBy("path").agg(F.count(F.lit(1)).alias(f"{name}_rows")), "path", "left")
    return counts.fillna(0)


def area_demand_supply_from_workbooks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_demand_supply_from_workbooks(tables.workbook_files(spark, data_dir))[0]


def plant_generation_from_workbooks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return plant_generation_from_workbooks(tables.workbook_files(spark, data_dir))[0]
