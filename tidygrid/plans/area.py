"""Area demand and supply from sheet ``Forecast`` of the daily reports.

Each report holds a block of nine area rows below a label containing
"Area wise Demand"; the report date sits in column D of the first row that
mentions "(Yesterday)". The job finds both labels per report, cuts the block,
stamps it with the date and lists the reports it had to skip.

Shuffles: every per-report table (anchors, dates, extents) is keyed by
``path``, so the joins between them and the block cells share one hash
partitioning; AQE turns the small ones into broadcasts at runtime and splits
a skewed report's partition if one report is very large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidygrid.functions.dates import cell_date
from tidygrid.functions.names import file_name_of, has_extension
from tidygrid.operators.grid import find_label_rows, sheet_cells, sheet_extents
from tidygrid.operators.filters import drop_blank_rows
from tidygrid.operators.rejects import rejects_from_reasons
from tidygrid.sources import tables

FORECAST = "Forecast"
# Labels of the Forecast sheet: the area block's title (matched in any case)
# and the marker of yesterday's figures (in any case for dating the area rows).
AREA_LABEL = "area wise demand"
YESTERDAY_LABEL = "(Yesterday)"
# The date of yesterday's figures is in column D of the marker's row.
DATE_COL = 3
# The block: nine rows starting three below the title, columns J to M.
BLOCK_OFFSET = 3
BLOCK_HEIGHT = 9
AREA_COL, DEMAND_COL, SUPPLY_COL, LOADSHED_COL = 9, 10, 11, 12
MIN_COLS = 12
AREA_EXTENSIONS = (".xlsm",)

BLOCK_COLUMNS = [("area", "text", AREA_COL), ("demand", "num", DEMAND_COL),
                 ("supply", "num", SUPPLY_COL), ("loadshed", "num", LOADSHED_COL)]


def forecast_anchors(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """(path, n_cols, area_row, yesterday_row, date_row) for every report with
    a Forecast sheet; the labels are found in one pass over its cells.
    ``yesterday_row`` holds the marker as it is spelt, ``date_row`` in any case."""
    extent = sheet_extents(sheets, FORECAST).select("path", "n_cols")
    labels = find_label_rows(cells, FORECAST, {"area_row": (AREA_LABEL, True),
                                               "yesterday_row": (YESTERDAY_LABEL, False),
                                               "date_row": (YESTERDAY_LABEL, True)})
    return extent.join(labels, "path", "left")


def forecast_values(cells: DataFrame, anchors: DataFrame) -> DataFrame:
    """The cells every area job needs, in one pass and one aggregation: the
    date cell (column D) on each report's ``date_row`` and the block
    columns J to M on its nine block rows, pivoted per (path, row).

    The area table reads both the report dates and the block rows from this
    one result, so it scans and shuffles the cell table once for both.
    """
    a = anchors.select("path", "area_row", "date_row")
    wanted = [DATE_COL, AREA_COL, DEMAND_COL, SUPPLY_COL, LOADSHED_COL]
    picked = sheet_cells(cells, FORECAST).filter(F.col("col").isin(wanted))
    row, col = F.col("row"), F.col("col")
    in_block = F.col("area_row").isNotNull() & row.between(F.col("area_row") + BLOCK_OFFSET,
                                                           F.col("area_row") + BLOCK_OFFSET + BLOCK_HEIGHT - 1)
    keep = ((col == DATE_COL) & (row == F.col("date_row"))) | ((col >= AREA_COL) & in_block)
    j = picked.join(a, "path").filter(keep)
    return (j.groupBy("path", "row", "area_row", "date_row")
            .agg(F.max(F.when(col >= AREA_COL, F.lit(True))).alias("has_block_cell"),
                 F.max(F.when(col == DATE_COL, F.col("text"))).alias("date_text"),
                 F.max(F.when(col == DATE_COL, F.col("ts"))).alias("date_ts"),
                 *[F.max(F.when(col == c, F.col(kind))).alias(name) for name, kind, c in BLOCK_COLUMNS]))


def _dates_of(values: DataFrame) -> DataFrame:
    return (values.filter(F.col("row") == F.col("date_row"))
            .select("path", cell_date("date_text", "date_ts").alias("report_date")))


def _blocks_of(values: DataFrame) -> DataFrame:
    in_block = F.col("area_row").isNotNull() & F.col("row").between(
        F.col("area_row") + BLOCK_OFFSET, F.col("area_row") + BLOCK_OFFSET + BLOCK_HEIGHT - 1)
    return (values.filter(in_block & F.col("has_block_cell"))
            .withColumn("offset", (F.col("row") - F.col("area_row") - BLOCK_OFFSET).cast("int")))


def report_dates(cells: DataFrame, anchors: DataFrame) -> DataFrame:
    """(path, report_date) for the reports of ``anchors`` with a '(Yesterday)'
    label and a non-blank date cell: the date cell in column D of that row,
    or its text read as a date."""
    return _dates_of(forecast_values(cells, anchors))


def report_anchor_rows(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """(path, area_row, yesterday_row) for every report with a Forecast sheet."""
    return forecast_anchors(cells, sheets).select("path", "area_row", "yesterday_row")


def area_blocks(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """The raw block rows of each report wide enough to hold one:
    (path, offset, area, demand, supply, loadshed)."""
    anchors = forecast_anchors(cells, sheets).filter(F.col("n_cols") >= MIN_COLS)
    return (_blocks_of(forecast_values(cells, anchors.filter(F.col("area_row").isNotNull())))
            .select("path", "offset", "area", "demand", "supply", "loadshed"))


def area_report_dates(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """(path, report_date, readable) for every report with a '(Yesterday)' label."""
    anchors = (forecast_anchors(cells, sheets).filter(F.col("yesterday_row").isNotNull())
               .withColumn("date_row", F.col("yesterday_row")))
    dates = report_dates(cells, anchors)
    return (anchors.select("path").join(dates, "path", "left")
            .select("path", "report_date", F.col("report_date").isNotNull().alias("readable")))


def _area_status(anchors: DataFrame, sheets: DataFrame, dates: DataFrame) -> DataFrame:
    reports = (sheets.select("path").distinct()
               .filter(has_extension(file_name_of("path"), AREA_EXTENSIONS)))
    return reports.join(anchors, "path", "left").join(dates, "path", "left")


def considered(file_name: str) -> F.Column:
    """Whether the area job opens a file of this name."""
    return has_extension(file_name, AREA_EXTENSIONS)


def _area_reason() -> F.Column:
    return (F.when(F.col("n_cols").isNull(), F.lit("no_forecast"))
            .when(F.col("area_row").isNull(), F.lit("no_area_anchor"))
            .when(F.col("n_cols") < MIN_COLS, F.lit("too_few_columns"))
            .when(F.col("date_row").isNotNull() & F.col("report_date").isNull(),
                  F.lit("bad_report_date")))


def area_demand_supply(cells: DataFrame, sheets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Demand and supply per area and report, and the rejected reports.

    Returns ``(table, rejects)``: table is (path, area, demand, supply, date),
    one row per block row that has an area, demand or supply; rejects is
    (job, path, stage, reason). Dates and block rows of the table come
    from one aggregation of the needed cells (see :func:`forecast_values`).
    """
    anchors = forecast_anchors(cells, sheets)
    status = _area_status(anchors, sheets, report_dates(cells, anchors))
    rejects = rejects_from_reasons(status, "area_demand_supply", _area_reason())
    # The table: reports that pass the name, sheet and layout checks; the date
    # check is applied after dating, from the same aggregated rows.
    usable = anchors.filter(has_extension(file_name_of("path"), AREA_EXTENSIONS)
                            & F.col("area_row").isNotNull() & (F.col("n_cols") >= MIN_COLS))
    values = forecast_values(cells, usable)
    # At most one date row and nine block rows per report reach this window.
    per_report = Window.partitionBy("path")
    dated = values.withColumn("date", F.max(F.when(F.col("row") == F.col("date_row"),
                                                   cell_date("date_text", "date_ts"))).over(per_report))
    readable = F.col("date_row").isNull() | F.col("date").isNotNull()
    rows = drop_blank_rows(_blocks_of(dated).filter(readable), ["area", "demand", "supply"], how="all")
    return rows.select("path", "area", "demand", "supply", "date"), rejects


# Jobs over a folder of tables -------------------------------------------------

def report_anchor_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_anchor_rows(tables.cells(spark, data_dir), tables.sheets(spark, data_dir))


def area_blocks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_blocks(tables.cells(spark, data_dir), tables.sheets(spark, data_dir))


def area_report_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_report_dates(tables.cells(spark, data_dir), tables.sheets(spark, data_dir))


def area_demand_supply_job(spark: SparkSession, data_dir: str) -> DataFrame:
    table, _ = area_demand_supply(tables.cells(spark, data_dir), tables.sheets(spark, data_dir))
    return table


def area_demand_supply_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, rejects = area_demand_supply(tables.cells(spark, data_dir), tables.sheets(spark, data_dir))
    return rejects
