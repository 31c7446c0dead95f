"""Generation per plant and day from sheet ``YesterdayGen``.

Each column from B on is one plant: its name on Excel row 3 and six measures
on rows 31 to 36. The report date is cell A2. Only eight sheet rows are read,
and that filter reaches the Parquet scan, so the consolidated workbook's long
hourly log below the measures never leaves the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidygrid.functions.dates import name_prefix_date
from tidygrid.functions.names import contains_ci, file_name_of, folder_of, has_extension, strip_ws
from tidygrid.operators.grid import column_records, lookup_cell, sheet_cells, sheet_extents
from tidygrid.operators.rejects import rejects_from_reasons
from tidygrid.schemas import MEASURE_NAMES
from tidygrid.sources import tables

GENERATION_SHEET = "YesterdayGen"
# Cell A2 holds the report date; Excel row 3 the plant names.
DATE_ROW, DATE_COL = 1, 0
NAME_ROW = 2
# Excel rows 31-36: energy (kWh), fuel cost, day peak, evening peak, and the
# forecast day and evening peaks, in that order.
MEASURE_ROWS = list(zip(MEASURE_NAMES, range(30, 36)))
MIN_ROWS = 36
GENERATION_EXTENSIONS = (".xls", ".xlsm")
DEFAULT_START = "2019-01-01"

OUTPUT_COLUMNS = ["path", "col", "date", "power_plant_name", *MEASURE_NAMES]


def generation_records(cells: DataFrame, sheets: DataFrame, reports: DataFrame | None = None) -> DataFrame:
    """One record per (report, column 1..n_cols-1) of every YesterdayGen
    sheet with at least 36 rows, blank and total columns included.

    ``reports`` (a table with ``path``) restricts the work to those reports;
    the restriction is a semi join applied to the cells before they are
    shuffled.
    """
    extents = sheets
    if reports is not None:
        keep = reports.select("path")
        cells = cells.join(keep, "path", "left_semi")
        extents = sheets.join(keep, "path", "left_semi")
    # Column stubs from the sheet extent (blank columns are records too) are
    # unioned with the cells of the eight rows read, and one aggregation per
    # (path, col) merges them; cell A2 lands in the col-0 group. A window per
    # report then hands its date to every column: its input is one row per
    # sheet column, bounded by the sheet's width, not by the report's cells.
    # Both follow one shuffle by report. Aggregating before it would make every
    # scan task sort all its cells (texts can't be aggregated by hash), for
    # little gain: a column has eight cells, often in different files.
    stubs = (column_records(extents, GENERATION_SHEET, first_col=1, min_rows=MIN_ROWS)
             .withColumn("_stub", F.lit(True)))
    rows = [DATE_ROW, NAME_ROW] + [r for _, r in MEASURE_ROWS]
    picked = (sheet_cells(cells, GENERATION_SHEET).filter(F.col("row").isin(rows))
              .select("path", "col", "row", "text", "num", "ts"))
    row = F.col("row")
    per_col = picked.unionByName(stubs, allowMissingColumns=True).repartition("path").groupBy("path", "col").agg(
        F.max("_stub").alias("_stub"),
        F.max(F.when(row == DATE_ROW, F.col("ts"))).alias("_a2"),
        F.max(F.when(row == NAME_ROW, F.col("text"))).alias("key"),
        *[F.max(F.when(row == r, F.col("num"))).alias(name) for name, r in MEASURE_ROWS])
    per_report = Window.partitionBy("path")
    dated = per_col.withColumn(
        "date", F.to_date(F.max(F.when(F.col("col") == DATE_COL, F.col("_a2"))).over(per_report)))
    return (dated.filter(F.col("_stub") & (F.col("col") >= 1))
            .select("path", "col", "date", F.col("key").alias("power_plant_name"), *MEASURE_NAMES))


def considered(file_name: str, start: str = DEFAULT_START, extensions=GENERATION_EXTENSIONS) -> F.Column:
    """Whether the generation job opens a file of this name: by extension and a readable day on or after ``start``."""
    return has_extension(file_name, extensions) & (name_prefix_date(file_name) >= F.lit(start).cast("date"))


def name_rejects(files: DataFrame, extensions=GENERATION_EXTENSIONS) -> DataFrame:
    """The rejects of report files (path) whose name holds no readable day; they need no opening."""
    unnamed = files.select("path").filter(has_extension(file_name_of("path"), extensions) & name_prefix_date(file_name_of("path")).isNull())
    return rejects_from_reasons(unnamed, "plant_generation", F.lit("bad_name_date"))


def plant_generation(cells: DataFrame, sheets: DataFrame, start: str = DEFAULT_START,
                     extensions=GENERATION_EXTENSIONS) -> tuple[DataFrame, DataFrame]:
    """Generation records of reports named on or after ``start``, and rejects.

    Reports are chosen by name before any cell is read: the first ten
    characters of the file name must be a date; unreadable names are
    rejected, earlier days are dropped without a reject.
    """
    reports = (sheets.select("path").distinct()
               .withColumn("file_name", file_name_of("path"))
               .filter(has_extension(F.col("file_name"), extensions))
               .withColumn("name_date", name_prefix_date("file_name")))
    extent = sheet_extents(sheets, GENERATION_SHEET).select("path", "n_rows")
    status = (reports.filter(F.col("name_date").isNull() | (F.col("name_date") >= F.lit(start).cast("date")))
              .join(extent, "path", "left"))
    reason = (F.when(F.col("name_date").isNull(), F.lit("bad_name_date"))
              .when(F.col("n_rows").isNull(), F.lit("no_generation_sheet"))
              .when(F.col("n_rows") < MIN_ROWS, F.lit("too_few_rows")))
    rejects = rejects_from_reasons(status, "plant_generation", reason)
    # The reports kept are a plain filter of the sheet rows (copies of a row
    # are identical), so pruning the cells needs no aggregation or shuffle.
    # The name is judged within the test of the rows: a condition on the path
    # alone would also be tried on every cell, which shares that column.
    needed_rows = F.when(considered(file_name_of("path"), start, extensions), MIN_ROWS)
    kept = (sheets.filter((F.col("sheet") == GENERATION_SHEET) & (F.col("n_rows") >= needed_rows))
            .select("path"))
    return generation_records(cells, sheets, kept), rejects


def plant_generation_report(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """Generation records of every report, whatever its name or date."""
    return generation_records(cells, sheets)


def generation_report_dates(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """(path, cell_date, name_date) per report with a YesterdayGen sheet."""
    reports = sheet_extents(sheets, GENERATION_SHEET).select("path")
    a2 = lookup_cell(cells, GENERATION_SHEET, DATE_ROW, DATE_COL).select("path", F.to_date("ts").alias("cell_date"))
    return (reports.join(a2, "path", "left")
            .select("path", "cell_date", name_prefix_date(file_name_of("path")).alias("name_date")))


def generation_columns(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """(path, col, name, measures) with the six measures as one array."""
    rec = generation_records(cells, sheets)
    return rec.select("path", "col", F.col("power_plant_name").alias("name"),
                      F.array(*[F.col(m) for m in MEASURE_NAMES]).alias("measures"))


def misdated_reports(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """Reports whose A2 date is not the date in their file name."""
    d = generation_report_dates(cells, sheets)
    return (d.filter(F.col("cell_date").isNotNull() & F.col("name_date").isNotNull()
                     & (F.col("cell_date") != F.col("name_date")))
            .select("path", "name_date", "cell_date",
                    F.datediff("cell_date", "name_date").cast("int").alias("days_off")))


def plant_rows(generation: DataFrame) -> DataFrame:
    """Dated records of real plants: a name that is not a total column."""
    return generation.filter(F.col("date").isNotNull() & F.col("power_plant_name").isNotNull()
                             & ~contains_ci("power_plant_name", "total"))


def plant_energy_monthly(generation: DataFrame) -> DataFrame:
    """Energy and fuel cost per plant (name trimmed) and month."""
    rows = plant_rows(generation)
    return (rows.groupBy(strip_ws("power_plant_name").alias("plant"),
                         F.trunc("date", "month").alias("month"))
            .agg(F.sum("energy_produced_kwh").alias("energy_kwh"),
                 F.sum("fuel_cost").alias("fuel_cost"),
                 F.countDistinct("date").alias("days")))


def top_plants_by_energy(monthly: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` plants with most energy in each month (a top-k report)."""
    w = Window.partitionBy("month").orderBy(F.col("energy_kwh").desc_nulls_last(), F.col("plant").asc())
    return (monthly.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("month", F.col("rank").cast("int"), "plant", "energy_kwh"))


def approx_distinct_plants(records: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct plant names per folder and year."""
    rows = records.filter(F.col("power_plant_name").isNotNull() & F.col("date").isNotNull())
    return (rows.groupBy(folder_of("path").alias("folder"), F.year("date").cast("int").alias("year"))
            .agg(F.approx_count_distinct("power_plant_name", rsd).alias("approx_plants")))


def approx_energy_quantiles(generation: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of daily energy per plant."""
    rows = generation.filter(F.col("power_plant_name").isNotNull() & F.col("energy_produced_kwh").isNotNull())
    q = F.percentile_approx("energy_produced_kwh", [0.5, 0.95], accuracy)
    return (rows.groupBy(strip_ws("power_plant_name").alias("plant"))
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("plant", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))


# Jobs over a folder of tables -------------------------------------------------

def _inputs(spark, data_dir):
    return tables.cells(spark, data_dir), tables.sheets(spark, data_dir)


def plant_generation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return plant_generation(*_inputs(spark, data_dir))[0]


def plant_generation_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return plant_generation(*_inputs(spark, data_dir))[1]


def plant_generation_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return plant_generation_report(*_inputs(spark, data_dir))


def generation_report_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return generation_report_dates(*_inputs(spark, data_dir))


def generation_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return generation_columns(*_inputs(spark, data_dir))


def misdated_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return misdated_reports(*_inputs(spark, data_dir))


def plant_energy_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return plant_energy_monthly(plant_generation_job(spark, data_dir))


def top_plants_by_energy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_plants_by_energy(plant_energy_monthly_job(spark, data_dir))


def approx_distinct_plants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_plants(plant_generation_report_job(spark, data_dir))


def approx_energy_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_energy_quantiles(plant_generation_job(spark, data_dir))
