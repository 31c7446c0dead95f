"""Jobs that follow reports through the archive: generation under standard
names, broken files to fetch again, revisions of a day's report, the registry
as it grew with each download day, drifting layouts and wrong area totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidygrid.functions.dates import dmy_name_date, name_prefix_date, ymd_name_date, ymd_shape
from tidygrid.functions.names import (clean_area_label, contains_ci, file_name_of, folder_of, has_extension, is_duplicate_copy,
                                      listing_of, match_key, strip_ws, zone_of)
from tidygrid.operators.grid import find_label_rows, lookup_cell, sheet_cells, sheet_extents
from tidygrid.operators.joins import apply_name_overrides
from tidygrid.operators.rejects import rejects_from_reasons
from tidygrid.operators.windows import running_totals
from tidygrid.plans import area, downloads, registry
from tidygrid.plans import generation as gen
from tidygrid.plans.naming import rename_plan, resolve_overrides
from tidygrid.plans.workbooks import decoded_tables
from tidygrid.session import materialize, scratch_path
from tidygrid.sources import tables
from tidygrid.sources.cell_store import read_cell_store, write_cell_store
from tidygrid.sources.csv import read_csv, write_csv

CAPACITY_HOURS = 24 * 1000.0  # kWh that one MW gives in a day


def names_after_renaming(files: DataFrame, overrides: DataFrame) -> DataFrame:
    """(path, file_name) of the archive's files once the rename plan is carried out; numbered copies are gone."""
    renamed = F.col("action").isin("override", "rename")
    return (rename_plan(files, overrides).filter(F.col("action") != "duplicate")
            .select("path", F.when(renamed, F.col("target_name")).otherwise(F.col("file_name")).alias("file_name")))


def renamed_archive_generation(cells: DataFrame, sheets: DataFrame, files: DataFrame, overrides: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(table, rejects): generation records of the archive under its standard names.

    Reports with messy names, which the plain generation job loses, are judged
    by the name that the rename plan gives them. No file is touched: paths are
    those before renaming, ``file_name`` is the name after it.
    """
    extents = sheet_extents(sheets, gen.GENERATION_SHEET).select("path", "n_rows")
    # Written first: the rules on new names would repeat the long expressions that make them.
    reports = (materialize(names_after_renaming(files, overrides)).join(sheets.select("path").distinct(), "path", "left_semi")
               .filter(has_extension("file_name", gen.GENERATION_EXTENSIONS)).join(extents, "path", "left"))
    day = name_prefix_date("file_name")
    reports = reports.filter(day.isNull() | (day >= F.lit(gen.DEFAULT_START).cast("date")))
    reason = (F.when(day.isNull(), F.lit("bad_name_date")).when(F.col("n_rows").isNull(), F.lit("no_generation_sheet"))
              .when(F.col("n_rows") < gen.MIN_ROWS, F.lit("too_few_rows")))
    kept = reports.filter(reason.isNull()).select("path", "file_name")
    table = gen.generation_records(cells, sheets, kept).join(kept, "path")
    return (table.select("path", "file_name", *[c for c in gen.OUTPUT_COLUMNS if c != "path"]),
            rejects_from_reasons(reports, "renamed_archive_generation", reason))


def broken_file_refetch(pages: DataFrame, seeds: DataFrame, files: DataFrame, undecodable: DataFrame) -> DataFrame:
    """Download links of held files that are of no use: empty, or listed in ``undecodable`` (path, reason).

    The daily manifest skips them because their names exist. Each file is listed
    once, with its first link on the walk.
    """
    def place(path):
        return [zone_of(folder_of(path)).alias("archive"), listing_of(folder_of(path)).alias("listing"), file_name_of(path).alias("file_name")]

    empty = files.filter(F.col("length") == 0).select("path", F.lit("empty").alias("reason"), F.lit(0).alias("rank"))
    bad = (empty.unionByName(undecodable.select("path", "reason", F.lit(1).alias("rank")))
           .groupBy("path").agg(F.min_by("reason", "rank").alias("reason")).select(*place("path"), "reason"))
    links = downloads.walk_links(pages, seeds, "daily", downloads.DAILY_MAX_PAGES)
    first = (links.join(bad, ["archive", "listing", "file_name"]).groupBy("seed_id", "file_name", "reason")
             .agg(F.min(F.struct("page_no", "pos", "url")).alias("link")))
    return first.select("seed_id", "link.page_no", "link.pos", "link.url", "file_name", "reason")


def with_report_days(named: DataFrame, overrides: DataFrame) -> DataFrame:
    """``named`` (file_name, ...) with each file's report ``day``: year-first, else day-first, from its override or its own name.
    Numbered copies and lock files have none."""
    rows = apply_name_overrides(named, resolve_overrides(overrides), out="_override")
    name = F.coalesce("_override", "file_name")
    day = F.when(ymd_shape(name), ymd_name_date(name)).otherwise(dmy_name_date(name))
    return rows.withColumn("day", F.when(~is_duplicate_copy("file_name") & ~F.col("file_name").startswith("~$"), day)).drop("_override")


def archive_day_status(pages: DataFrame, seeds: DataFrame, files: DataFrame, overrides: DataFrame, area_rows: DataFrame,
                       generation: DataFrame) -> DataFrame:
    """(archive, date, linked, held, area_rows, generation_rows): every report day from the download site to the extracted tables.

    A day that is linked but not held was never fetched; one that is held but
    gives no rows was lost in extraction.
    """
    links = downloads.walk_links(pages, seeds, "daily", downloads.DAILY_MAX_PAGES).select("archive", "file_name").distinct()
    # Percent escapes only: a plus sign in a name is a plus sign.
    plain = F.try_url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B")))
    linked = (with_report_days(links.withColumn("file_name", F.coalesce(plain, "file_name")), overrides).filter("day is not null")
              .select("archive", "day").distinct().withColumn("linked", F.lit(True)))
    archives = seeds.filter("listing = 'daily'").select("archive").distinct()
    held = (with_report_days(files.filter("length > 0"), overrides).filter("day is not null")
            .select("path", "day", zone_of(folder_of("path")).alias("archive"), listing_of(folder_of("path")).alias("listing"))
            .filter("listing = 'daily'").join(archives, "archive", "left_semi"))
    for name, rows in (("area_rows", area_rows), ("generation_rows", generation)):
        held = held.join(rows.groupBy("path").agg(F.count(F.lit(1)).alias(name)), "path", "left")
    days = held.groupBy("archive", "day").agg(F.lit(True).alias("held"), F.sum("area_rows").alias("area_rows"), F.sum("generation_rows").alias("generation_rows"))
    return (linked.join(days, ["archive", "day"], "full").fillna(False, ["linked", "held"]).fillna(0, ["area_rows", "generation_rows"])
            .select("archive", F.col("day").alias("date"), "linked", "held", "area_rows", "generation_rows"))


def registry_updates(seen: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """What each arrival day changed in the registry: (arrival_date, power_station, change, file_name, previous_file_name).

    ``seen`` holds (power_station, file_name, arrival_date), ``known`` the stored
    registry (power_station, file_name) before them. A plant's source is the
    smallest file name that holds it, so a late report can replace an earlier
    source. The window runs over one row per plant and arrival day.
    """
    daily = seen.groupBy("power_station", "arrival_date").agg(F.min("file_name").alias("file_name"))
    if known is not None:
        daily = daily.unionByName(known.select("power_station", "file_name", F.lit(None).cast("date").alias("arrival_date")))
    before = Window.partitionBy("power_station").orderBy(F.col("arrival_date").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return (daily.withColumn("previous_file_name", F.min("file_name").over(before))
            .filter("arrival_date is not null and (previous_file_name is null or file_name < previous_file_name)")
            .select("arrival_date", "power_station", F.when(F.col("previous_file_name").isNull(), "new").otherwise("replaced").alias("change"),
                    "file_name", "previous_file_name"))


def update_registry(cells: DataFrame, sheets: DataFrame, files: DataFrame, state_dir: str) -> DataFrame:
    """Bring the registry stored below ``state_dir`` up to date with newly arrived reports, and return the log of what changed.

    Only reports whose arrival day is later than all days covered so far are
    read; the stored registry holds one row per plant. Each run writes the next
    version of the registry (with the last day that it covers) and its log, as
    CSV with a header; a run that fails midway leaves the last version in place.
    """
    spark = cells.sparkSession
    base = state_dir.rstrip("/")
    versions = f"{base}/registry"
    spark.createDataFrame([], "power_station string, file_name string, through date").write.mode("ignore").parquet(f"{versions}/version=0")
    stored = spark.read.parquet(versions)
    version, through = stored.agg(F.coalesce(F.max("version"), F.lit(0)), F.max("through")).first()
    known = stored.filter(F.col("version") == version).select("power_station", "file_name")
    arrived = files.select("path", F.to_date("modified_at").alias("arrival_date"))
    if through is not None:
        arrived = arrived.filter(F.col("arrival_date") > F.lit(through))
    new = [t.join(arrived.select("path"), "path", "left_semi") for t in (cells, sheets)]
    seen = registry.registry_candidates(*new).join(arrived, "path").select("power_station", "file_name", "arrival_date")
    log_path = f"{base}/log/version={version + 1}"
    write_csv(registry_updates(seen, known), log_path)
    log = read_csv(spark, log_path, "arrival_date date, power_station string, change string, file_name string, previous_file_name string")
    last = arrived.agg(F.max("arrival_date")).first()[0] or through
    merged = known.unionByName(log.select("power_station", "file_name")).groupBy("power_station").agg(F.min("file_name").alias("file_name"))
    merged.withColumn("through", F.lit(last).cast("date")).write.mode("overwrite").parquet(f"{versions}/version={version + 1}")
    return log


def layout_drift(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """(block, position, year, label, reports): the labels found at the fixed places that the extraction jobs read.

    A moved row or column shows as a new label (or none) in some year. ``cells``
    is best read from a cell store, where only a few rows of each sheet are touched.
    """
    anchors = (sheet_extents(sheets, area.FORECAST).select("path")
               .join(find_label_rows(cells, area.FORECAST, {"area_row": (area.AREA_LABEL, True)}), "path", "left"))
    generation = sheet_extents(sheets, gen.GENERATION_SHEET).select("path")
    forecast = sheet_cells(cells, area.FORECAST)
    plants = forecast.filter((F.col("row") == 4) & F.col("col").between(0, 4)).select("path", (F.col("col") + 1).alias("position"), "text")
    heads = (forecast.filter(F.col("col").between(9, 12)).join(anchors.filter("area_row is not null"), "path")
             .filter(F.col("row") == F.col("area_row") + 2).select("path", (F.col("col") - 8).alias("position"), "text"))
    measures = (sheet_cells(cells, gen.GENERATION_SHEET).filter(F.col("row").between(30, 35) & (F.col("col") == 0))
                .select("path", (F.col("row") - 29).alias("position"), "text"))
    out = None
    for block, reports, size, found in (("plant_table", anchors, 5, plants), ("area_block", anchors.filter("area_row is not null"), 4, heads),
                                        ("measures", generation, 6, measures)):
        places = reports.select("path", F.explode(F.sequence(F.lit(1), F.lit(size))).alias("position"))
        texts = found.groupBy("path", "position").agg(F.max("text").alias("text"))
        label = F.lower(strip_ws("text"))
        part = (places.join(texts, ["path", "position"], "left")
                .groupBy(F.lit(block).alias("block"), "position", F.year(ymd_name_date(file_name_of("path"))).alias("year"), F.when(label != "", label).alias("label"))
                .agg(F.count(F.lit(1)).alias("reports")))
        out = part if out is None else out.unionByName(part)
    return out


def area_total_check(plant_rows: DataFrame) -> DataFrame:
    """Each stated area total beside the plants' capacity above and below it, up to the next total on either side.

    ``nearer`` tells whether totals close or open their blocks. Rows are added
    up by running totals over sorted ranges, so a long table isn't held by one task.
    """
    marker = contains_ci("name", registry.MARKER)
    rows = (plant_rows.filter(marker | ~contains_ci("name", registry.SUBTOTAL))
            .select("path", "row", "name", "present", marker.cast("long").alias("marker")))
    # A total and the plants below it, up to the next total, share a number.
    blocks = running_totals(rows, group="path", order=["row"], value="marker", total="block", position="place")
    plants = blocks.filter("marker = 0").groupBy("path", "block").agg(F.coalesce(F.sum("present"), F.lit(0.0)).alias("mw"))
    totals = blocks.filter("marker = 1").withColumn("before", F.col("block") - 1)
    both = (totals.join(plants.withColumnRenamed("mw", "below_mw"), ["path", "block"], "left")
            .join(plants.select("path", F.col("block").alias("before"), F.col("mw").alias("above_mw")), ["path", "before"], "left")
            .fillna(0.0, ["above_mw", "below_mw"]))
    above, below = F.abs(F.col("above_mw") - F.col("present")), F.abs(F.col("below_mw") - F.col("present"))
    return both.select("path", "row", clean_area_label("name").alias("area"), F.col("present").alias("stated_mw"), "above_mw", "below_mw",
                       F.when(above < below, "above").when(below < above, "below").when(above == below, "both").alias("nearer"))


def report_versions(cells: DataFrame, files: DataFrame, generation: DataFrame) -> DataFrame:
    """(path, folder, report_date, old_path, last): the reports of each folder and day in order of download."""
    day = (lookup_cell(cells, registry.FORECAST, registry.REPORT_DATE_ROW, registry.REPORT_DATE_COL)
           .select("path", F.to_date("ts").alias("report_date")).filter("report_date is not null"))
    of_day = Window.partitionBy("folder", "report_date").orderBy("modified_at", "path")
    return (day.join(files.select("path", "modified_at"), "path").join(generation.select("path").distinct(), "path", "left_semi")
            .withColumn("folder", folder_of("path"))
            .select("path", "folder", "report_date", F.lag("path").over(of_day).alias("old_path"), F.lead("path").over(of_day).isNull().alias("last")))


def report_revisions(versions: DataFrame, generation: DataFrame) -> DataFrame:
    """Plants whose energy a re-issued report changed against the version of its day just before."""
    energy = (generation.filter(F.col("power_plant_name").isNotNull() & ~contains_ci("power_plant_name", "total"))
              .groupBy("path", strip_ws("power_plant_name").alias("plant")).agg(F.sum("energy_produced_kwh").alias("kwh")))
    pairs = versions.filter("old_path is not null").select("folder", "report_date", "old_path", F.col("path").alias("new_path"))
    sides = [pairs.join(energy.withColumnRenamed("path", side), side).select(*pairs.columns, "plant", F.when(F.lit(side == "old_path"), F.col("kwh")).alias("old"),
                                                                         F.when(F.lit(side == "new_path"), F.col("kwh")).alias("new")) for side in ("old_path", "new_path")]
    return (sides[0].unionByName(sides[1]).groupBy(*pairs.columns, "plant").agg(F.max("old").alias("old_energy_kwh"), F.max("new").alias("new_energy_kwh"))
            .filter(~F.col("old_energy_kwh").eqNullSafe(F.col("new_energy_kwh"))))


def least_cost_dispatch(generation: DataFrame, plant_rows: DataFrame) -> DataFrame:
    """Each report's generation dealt out anew, cheapest plants first, up to what their capacity gives in a day."""
    rows = (generation.filter(F.col("power_plant_name").isNotNull() & ~contains_ci("power_plant_name", "total")
                              & (F.col("energy_produced_kwh") > 0) & F.col("fuel_cost").isNotNull())
            .select("path", "col", "power_plant_name", F.col("energy_produced_kwh").alias("energy_kwh"),
                    (F.col("fuel_cost") / F.col("energy_produced_kwh")).alias("cost_per_kwh"), match_key("power_plant_name").alias("key")))
    capacity = plant_rows.groupBy("path", match_key("name").alias("key")).agg(F.max("present").alias("mw"))
    plants = (rows.join(capacity, ["path", "key"], "left")
              .withColumn("capacity_kwh", F.greatest("energy_kwh", F.col("mw") * CAPACITY_HOURS)))
    # A report's plants are the columns of one sheet, so a report fits into a window.
    report = Window.partitionBy("path")
    cheaper = report.orderBy("cost_per_kwh", "col").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("energy_kwh").over(report) - F.coalesce(F.sum("capacity_kwh").over(cheaper), F.lit(0.0))
    return plants.select("path", "col", "power_plant_name", "energy_kwh", "cost_per_kwh", "capacity_kwh",
                         F.greatest(F.lit(0.0), F.least("capacity_kwh", left)).alias("dispatched_kwh"))


# Jobs over a folder of tables -------------------------------------------------

def _inputs(spark, data_dir):
    return tables.cells(spark, data_dir), tables.sheets(spark, data_dir)


def renamed_archive_generation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the table and its rejects below the session's checkpoint folder and returns the written table."""
    table, rejects = renamed_archive_generation(*_inputs(spark, data_dir), tables.archive_files(spark, data_dir), tables.name_overrides(spark, data_dir))
    out = scratch_path(spark, "renamed-generation")
    write_csv(table, f"{out}/renamed_archive_generation")
    write_csv(rejects, f"{out}/rejects")
    return read_csv(spark, f"{out}/renamed_archive_generation", table.schema)


def broken_file_refetch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    undecodable = decoded_tables(tables.workbook_files(spark, data_dir), ())[2]
    return broken_file_refetch(tables.listing_pages(spark, data_dir), tables.listing_seeds(spark, data_dir),
                               tables.archive_files(spark, data_dir), undecodable)


def archive_day_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of reports that aren't decoded yet come from the stored workbooks."""
    cells, sheets = _inputs(spark, data_dir)
    new = decoded_tables(tables.workbook_files(spark, data_dir).join(sheets.select("path"), "path", "left_anti"))
    cells, sheets = cells.unionByName(new[0]), sheets.unionByName(new[1])
    return archive_day_status(tables.listing_pages(spark, data_dir), tables.listing_seeds(spark, data_dir), tables.archive_files(spark, data_dir),
                              tables.name_overrides(spark, data_dir), area.area_demand_supply(cells, sheets)[0], gen.plant_generation_report(cells, sheets))


def registry_update_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of a registry that starts empty, in a fresh folder below the session's checkpoint folder."""
    return update_registry(*_inputs(spark, data_dir), tables.archive_files(spark, data_dir), scratch_path(spark, "registry"))


def layout_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads the labels from a cell store written below the session's checkpoint folder."""
    store = scratch_path(spark, "cells")
    write_cell_store(tables.cells(spark, data_dir), store)
    return layout_drift(read_cell_store(spark, store), tables.sheets(spark, data_dir))


def area_total_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_total_check(registry.plant_table_rows(*_inputs(spark, data_dir)))


def report_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Also writes the generation table with only each day's last version, below the session's checkpoint folder."""
    generation = materialize(gen.plant_generation_report_job(spark, data_dir))
    versions = materialize(report_versions(tables.cells(spark, data_dir), tables.archive_files(spark, data_dir), generation))
    write_csv(generation.join(versions.filter("last").select("path"), "path", "left_semi"), scratch_path(spark, "last-versions"))
    return report_revisions(versions, generation)


def least_cost_dispatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return least_cost_dispatch(gen.plant_generation_job(spark, data_dir), registry.plant_table_rows(*_inputs(spark, data_dir)))
