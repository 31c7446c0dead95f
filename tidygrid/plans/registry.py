"""The plant registry: plants as first seen in the reports' Forecast plant
tables, merged with the published registry, and matched to generation.

The plant table starts on Excel row 7 (0-based row 6) with columns A to E:
name, fuel, producer, installed and present capacity. Its rows are grouped
into areas by "... Area Total" rows; each plant takes the label of the
nearest such row above it (or below it, as an option).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidygrid.functions.names import clean_area_label, contains_ci, file_name_of, has_extension, match_key
from tidygrid.operators.filters import drop_subtotal_rows
from tidygrid.operators.grid import lookup_cell, read_header_table
from tidygrid.operators.sets import union_reports
from tidygrid.operators.windows import carry_group_label, first_seen, latest_by
from tidygrid.plans import generation as gen
from tidygrid.sources import tables
from tidygrid.sources.registry import parse_registry_lines

FORECAST = "Forecast"
FIRST_ROW = 6
MIN_COLS = 5
TABLE_COLUMNS = [("name", "text", 0), ("fuel", "text", 1), ("producer", "text", 2),
                 ("installed", "num", 3), ("present", "num", 4)]
MARKER = "area total"
SUBTOTAL = "total"
REGISTRY_EXTENSIONS = (".xls", ".xlsm")
# Cell B2 of the Forecast sheet holds the report date.
REPORT_DATE_ROW, REPORT_DATE_COL = 1, 1

REGISTRY_COLUMNS = ["power_station", "area", "fuel_type", "installed_capacity",
                    "present_capacity", "producer", "file_name", "row"]


def plant_table_rows(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """(path, row, name, fuel, producer, installed, present) from row 6 down,
    for Forecast sheets at least five columns wide; rows without a name are
    dropped, total and footer rows kept."""
    t = read_header_table(cells, sheets, FORECAST, first_row=FIRST_ROW,
                          columns=TABLE_COLUMNS, min_cols=MIN_COLS)
    return (t.filter(F.col("name").isNotNull())
            .select("path", "row", "name", "fuel", "producer", "installed", "present"))


def label_areas(rows: DataFrame, direction: str = "forward") -> DataFrame:
    """Plant rows with their area, subtotal rows dropped."""
    marker = F.when(contains_ci("name", MARKER), clean_area_label("name"))
    labeled = carry_group_label(rows, key="path", order="row", marker_label=marker,
                                direction=direction, out="area")
    return drop_subtotal_rows(labeled, "name", SUBTOTAL)


def area_labels(cells: DataFrame, sheets: DataFrame, direction: str = "forward") -> DataFrame:
    return label_areas(plant_table_rows(cells, sheets), direction).select("path", "row", "name", "area")


def registry_candidates(cells: DataFrame, sheets: DataFrame, direction: str = "forward") -> DataFrame:
    """Every report's plants in the registry's columns, with the report's path."""
    rows = plant_table_rows(cells, sheets).filter(has_extension(file_name_of("path"), REGISTRY_EXTENSIONS))
    return (label_areas(rows, direction)
            .select(F.col("name").alias("power_station"), "area", F.col("fuel").alias("fuel_type"),
                    F.col("installed").alias("installed_capacity"),
                    F.col("present").alias("present_capacity"), "producer",
                    file_name_of("path").alias("file_name"), "row", "path"))


def plant_registry(cells: DataFrame, sheets: DataFrame, known: DataFrame | None = None,
                   direction: str = "forward") -> DataFrame:
    """Every plant as first seen, in ascending file name order."""
    return plant_registry_sources(cells, sheets, known, direction).select(*REGISTRY_COLUMNS)


def plant_registry_sources(cells: DataFrame, sheets: DataFrame, known: DataFrame | None = None,
                           direction: str = "forward") -> DataFrame:
    """The registry's rows with the ``path`` of the report that each was read from.

    A name's rows all come from the smallest file name that holds it, so a
    name repeated inside that report is kept as often as it occurs there.
    ``known`` (a table with ``power_station``) removes names already
    registered before the selection.
    """
    cand = registry_candidates(cells, sheets, direction)
    return first_seen(cand, "power_station", "file_name", known).select(*REGISTRY_COLUMNS, "path")


def plant_first_seen_log(registry: DataFrame) -> DataFrame:
    """Which report introduced each registry row's plant."""
    return registry.select("file_name", "row", "power_station")


def published_registry(lines: DataFrame) -> DataFrame:
    return parse_registry_lines(lines)


def registry_capacity_by_area(registry: DataFrame) -> DataFrame:
    return (registry.groupBy("area")
            .agg(F.count(F.lit(1)).alias("plants"),
                 F.coalesce(F.sum("installed_capacity"), F.lit(0)).cast("long").alias("installed_mw"),
                 F.coalesce(F.sum("present_capacity"), F.lit(0)).cast("long").alias("present_mw")))


def registry_upsert_latest(published: DataFrame, cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """The published registry merged with every report's plant rows: a
    plant seen in reports takes its row from the greatest file name (then
    row, then path); unseen plants keep the published values; new plants are added."""
    rows = (label_areas(plant_table_rows(cells, sheets))
            .select(F.col("name").alias("power_station"), "area", F.col("fuel").alias("fuel_type"),
                    F.col("installed").alias("installed_capacity"),
                    F.col("present").alias("present_capacity"), "producer",
                    file_name_of("path").alias("file_name"), "row", "path"))
    latest = latest_by(rows, "power_station", ["file_name", "row", "path"],
                       ["area", "fuel_type", "installed_capacity", "present_capacity", "producer"])
    pub = published.select(
        "power_station", *[F.col(c).alias(f"p_{c}") for c in
                           ["area", "fuel_type", "installed_capacity", "present_capacity", "producer"]])
    merged = pub.join(latest, "power_station", "full_outer")
    seen = F.col("file_name").isNotNull()

    def pick(c):
        return F.when(seen, F.col(c)).otherwise(F.col(f"p_{c}"))

    return merged.select(
        "power_station", pick("area").alias("area"), pick("fuel_type").alias("fuel_type"),
        pick("installed_capacity").cast("double").alias("installed_capacity"),
        pick("present_capacity").cast("double").alias("present_capacity"),
        pick("producer").alias("producer"),
        F.when(seen, F.col("file_name")).otherwise(F.lit("published")).alias("source"))


def plant_capacity_history(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """Periods in which each plant kept the same present capacity.

    One value per plant and report date (the largest present capacity that
    day), then a gaps-and-islands pass: a period is a maximal run of the
    plant's consecutive report dates with an equal value (null equal null).
    """
    dates = (lookup_cell(cells, FORECAST, REPORT_DATE_ROW, REPORT_DATE_COL)
             .select("path", F.to_date("ts").alias("date")).filter(F.col("date").isNotNull()))
    rows = (plant_table_rows(cells, sheets).filter(~contains_ci("name", SUBTOTAL))
            .join(dates, "path"))
    daily = rows.groupBy(F.col("name").alias("power_station"), "date").agg(F.max("present").alias("present"))
    w = Window.partitionBy("power_station").orderBy("date")
    prev = F.lag("present").over(w)
    first = F.row_number().over(w) == 1
    changed = first | ~prev.eqNullSafe(F.col("present"))
    runs = (daily.withColumn("_chg", F.when(changed, 1).otherwise(0))
            .withColumn("_run", F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return (runs.groupBy("power_station", "_run")
            .agg(F.min("date").alias("valid_from"), F.max("date").alias("valid_to"),
                 F.first("present").alias("present_capacity"))
            .select("power_station", "valid_from", "valid_to", "present_capacity"))


def registry_changes(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """Each dated report in which a plant's fuel, producer or capacities differ
    from the plant's previous report: (power_station, date, prev_date,
    changed, fuel_type, producer, installed_capacity, present_capacity),
    ``changed`` naming the attributes that moved (nulls compare equal).

    One value per plant and report date first (the largest of each attribute
    that day), so the window per plant is bounded by its report dates.
    """
    dates = (lookup_cell(cells, FORECAST, REPORT_DATE_ROW, REPORT_DATE_COL)
             .select("path", F.to_date("ts").alias("date")).filter(F.col("date").isNotNull()))
    rows = drop_subtotal_rows(plant_table_rows(cells, sheets), "name", SUBTOTAL).join(dates, "path")
    attrs = {"fuel_type": "fuel", "producer": "producer", "installed_capacity": "installed",
             "present_capacity": "present"}
    daily = rows.groupBy(F.col("name").alias("power_station"), "date").agg(
        *[F.max(src).alias(out) for out, src in attrs.items()])
    w = Window.partitionBy("power_station").orderBy("date")
    prev = daily.select("*", F.lag("date").over(w).alias("prev_date"),
                        *[F.lag(c).over(w).alias(f"_p_{c}") for c in attrs])
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_p_{c}")), F.lit(c))
                                        for c in attrs]))
    return (prev.filter(F.col("prev_date").isNotNull())
            .withColumn("changed", changed)
            .filter(F.size("changed") > 0)
            .select("power_station", "date", "prev_date", "changed", *attrs))


def matched_generation(generation: DataFrame, published: DataFrame) -> DataFrame:
    """Plant generation rows with the registry row whose loose name key
    matches (trimmed, white space collapsed, case ignored)."""
    plants = generation.filter(F.col("power_plant_name").isNotNull()
                               & ~contains_ci("power_plant_name", "total"))
    # The published registry is small and fixed; the planner broadcasts it from
    # its measured size (and would shuffle it past the threshold).
    reg = published.select(match_key("power_station").alias("_k"),
                           F.col("power_station").alias("r_power_station"),
                           F.col("fuel_type").alias("r_fuel_type"),
                           F.col("present_capacity").alias("r_present_capacity"))
    return plants.withColumn("_k", match_key("power_plant_name")).join(reg, "_k", "left")


def daily_fuel_mix(generation: DataFrame, published: DataFrame) -> DataFrame:
    m = matched_generation(generation, published)
    fuel = F.when(F.col("r_power_station").isNull(), F.lit("unregistered")).otherwise(F.col("r_fuel_type"))
    return (m.groupBy("date", fuel.alias("fuel_type"))
            .agg(F.sum("energy_produced_kwh").alias("energy_kwh")))


def plant_capacity_factor(generation: DataFrame, published: DataFrame) -> DataFrame:
    m = matched_generation(generation, published).filter(
        (F.col("r_present_capacity") > 0) & F.col("energy_produced_kwh").isNotNull())
    cf = F.try_divide(F.col("energy_produced_kwh"), F.col("r_present_capacity") * F.lit(1000.0 * 24))
    return m.select("path", "col", F.col("r_power_station").alias("power_station"), "date",
                    cf.alias("capacity_factor"))


def unregistered_generators(generation: DataFrame, published: DataFrame) -> DataFrame:
    m = matched_generation(generation, published).filter(F.col("r_power_station").isNull())
    return (m.groupBy("power_plant_name")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.countDistinct("path").alias("reports")))


def plant_name_clusters(names: DataFrame) -> DataFrame:
    """Spellings of one plant: names linked when equal after trimming,
    collapsing white space and ignoring case. That link is an equivalence,
    so each connected group is one key group, and its cluster is the group's
    smallest exact name."""
    distinct = names.select("name").filter(F.col("name").isNotNull()).distinct()
    k = distinct.withColumn("_k", match_key("name"))
    smallest = k.groupBy("_k").agg(F.min("name").alias("cluster"))
    return k.join(smallest, "_k").select("name", "cluster")


# Jobs over a folder of tables -------------------------------------------------

def _inputs(spark, data_dir):
    return tables.cells(spark, data_dir), tables.sheets(spark, data_dir)


def _published(spark, data_dir):
    return published_registry(tables.registry_lines(spark, data_dir))


def plant_table_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return plant_table_rows(*_inputs(spark, data_dir))


def area_labels_forward_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_labels(*_inputs(spark, data_dir), direction="forward")


def area_labels_backward_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_labels(*_inputs(spark, data_dir), direction="backward")


def plant_registry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return plant_registry(*_inputs(spark, data_dir))


def plant_first_seen_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return plant_first_seen_log(plant_registry_job(spark, data_dir))


def registry_csv_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(spark, data_dir)


def registry_capacity_by_area_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry_capacity_by_area(_published(spark, data_dir))


def plant_registry_incremental_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return plant_registry(*_inputs(spark, data_dir), known=_published(spark, data_dir))


def registry_upsert_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry_upsert_latest(_published(spark, data_dir), *_inputs(spark, data_dir))


def plant_capacity_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return plant_capacity_history(*_inputs(spark, data_dir))


def daily_fuel_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_fuel_mix(gen.plant_generation_job(spark, data_dir), _published(spark, data_dir))


def plant_capacity_factor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return plant_capacity_factor(gen.plant_generation_job(spark, data_dir), _published(spark, data_dir))


def unregistered_generators_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unregistered_generators(gen.plant_generation_job(spark, data_dir), _published(spark, data_dir))


def plant_name_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cells, sheets = _inputs(spark, data_dir)
    names = union_reports(plant_table_rows(cells, sheets).select("name"),
                          gen.plant_generation(cells, sheets)[0].select(F.col("power_plant_name").alias("name")),
                          _published(spark, data_dir).select(F.col("power_station").alias("name")))
    return plant_name_clusters(names)


def registry_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry_changes(*_inputs(spark, data_dir))
