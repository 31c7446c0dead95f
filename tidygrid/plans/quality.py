"""Archive quality: the combined reject log, layout checks of every decoded
report, and the CSV export of the tidy tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidygrid.operators.grid import lookup_cell, sheet_extents
from tidygrid.operators.rejects import collect_rejects
from tidygrid.plans import area, generation, registry
from tidygrid.schemas import AREA, GENERATION, REGISTRY_OUT
from tidygrid.session import materialize, scratch_path
from tidygrid.sources import tables
from tidygrid.sources.csv import read_csv, write_csv

LAYOUT_CHECKS = ("forecast_sheet", "forecast_width", "area_anchor", "yesterday_date",
                 "generation_sheet", "generation_rows", "generation_date")


def archive_rejects(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """Every report skipped by the area and generation jobs, one row per job
    and report with the earliest failing stage."""
    _, area_rejects = area.area_demand_supply(cells, sheets)
    _, gen_rejects = generation.plant_generation(cells, sheets)
    return collect_rejects(area_rejects, gen_rejects)


def report_layout_validation(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """(path, check) for each failed layout check of each report. Checks of a
    sheet are not repeated when the sheet itself is missing."""
    paths = sheets.select("path").distinct()
    anchors = area.forecast_anchors(cells, sheets).withColumn("date_row", F.col("yesterday_row"))
    fc = anchors.select("path", F.col("n_cols").alias("fc_cols"), "area_row")
    dates = area.report_dates(cells, anchors).select(
        "path", F.col("report_date").isNotNull().alias("readable"))
    yg = sheet_extents(sheets, generation.GENERATION_SHEET).select("path", F.col("n_rows").alias("yg_rows"))
    a2 = lookup_cell(cells, generation.GENERATION_SHEET, generation.DATE_ROW, generation.DATE_COL) \
        .select("path", F.col("ts").isNotNull().alias("a2_is_date"))
    s = (paths.join(fc, "path", "left").join(yg, "path", "left")
         .join(dates, "path", "left").join(a2, "path", "left"))
    has_fc = F.col("fc_cols").isNotNull()
    has_yg = F.col("yg_rows").isNotNull()
    failed = {
        "forecast_sheet": ~has_fc,
        "forecast_width": has_fc & (F.col("fc_cols") < area.MIN_COLS),
        "area_anchor": has_fc & F.col("area_row").isNull(),
        "yesterday_date": has_fc & ~F.coalesce(F.col("readable"), F.lit(False)),
        "generation_sheet": ~has_yg,
        "generation_rows": has_yg & (F.col("yg_rows") < generation.MIN_ROWS),
        "generation_date": has_yg & ~F.coalesce(F.col("a2_is_date"), F.lit(False)),
    }
    checks = F.array(*[F.when(cond, F.lit(name)) for name, cond in failed.items()])
    return (s.select("path", F.explode(F.array_compact(checks)).alias("check")))


def write_area_demand_supply(cells: DataFrame, sheets: DataFrame, out_dir: str) -> dict[str, str]:
    """Run the area job and write its table and its rejects as CSV folders
    below ``out_dir``, replacing earlier output. Returns the folders."""
    table, rejects = area.area_demand_supply(cells, sheets)
    base = out_dir.rstrip("/")
    out = {"area_demand_supply": f"{base}/area_demand_supply", "rejects": f"{base}/area_demand_supply_rejects"}
    write_csv(table, out["area_demand_supply"])
    write_csv(rejects, out["rejects"])
    return out


def write_plant_generation(cells: DataFrame, sheets: DataFrame, out_dir: str) -> dict[str, str]:
    """Run the generation job and write its table and rejects as CSV folders."""
    table, rejects = generation.plant_generation(cells, sheets)
    base = out_dir.rstrip("/")
    out = {"plant_generation": f"{base}/plant_generation", "rejects": f"{base}/plant_generation_rejects"}
    write_csv(table, out["plant_generation"])
    write_csv(rejects, out["rejects"])
    return out


def write_plant_registry(cells: DataFrame, sheets: DataFrame, out_dir: str) -> dict[str, str]:
    """Run the registry job and write the registry and its first-seen log
    (file_name, power_station) as CSV folders. The registry is checkpointed
    first, so both files come from one computation."""
    reg = materialize(registry.plant_registry(cells, sheets))
    base = out_dir.rstrip("/")
    out = {"plant_registry": f"{base}/plant_registry", "log": f"{base}/plant_first_seen_log"}
    write_csv(reg, out["plant_registry"])
    write_csv(registry.plant_first_seen_log(reg).select("file_name", "power_station"), out["log"])
    return out


def write_registry_upsert(published: DataFrame, cells: DataFrame, sheets: DataFrame, out_dir: str) -> str:
    """Write the published registry merged with the reports' latest values."""
    path = f"{out_dir.rstrip('/')}/registry_upsert_latest"
    write_csv(registry.registry_upsert_latest(published, cells, sheets), path)
    return path


def export_tidy_tables(spark: SparkSession, cells: DataFrame, sheets: DataFrame, out_dir: str) -> DataFrame:
    """Write the area, generation and registry tables as CSV folders below
    ``out_dir`` (replacing earlier output) and return (table, rows) counted
    from the files read back."""
    written = {
        "area_demand_supply": (write_area_demand_supply(cells, sheets, out_dir)["area_demand_supply"], AREA),
        "plant_generation": (write_plant_generation(cells, sheets, out_dir)["plant_generation"], GENERATION),
        "plant_registry": (write_plant_registry(cells, sheets, out_dir)["plant_registry"], REGISTRY_OUT),
    }
    counts = None
    for name, (folder, schema) in written.items():
        back = read_csv(spark, folder, schema)
        c = back.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


# Jobs over a folder of tables -------------------------------------------------

def archive_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive_rejects(tables.cells(spark, data_dir), tables.sheets(spark, data_dir))


def report_layout_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_layout_validation(tables.cells(spark, data_dir), tables.sheets(spark, data_dir))


def export_tidy_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports below a fresh folder under the session's checkpoint folder."""
    out = scratch_path(spark, "export")
    return export_tidy_tables(spark, tables.cells(spark, data_dir), tables.sheets(spark, data_dir), out)
