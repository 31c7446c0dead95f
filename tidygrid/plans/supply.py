"""Series and rankings for demand and fuel forecasts: gap-free daily demand,
hourly load curves, the merit order of plants, how well the reports forecast
their own peaks, and whether supply and generation add up.

Each job aggregates report rows to the grain that it answers for before any
window, so no task ever holds a report's or a plant's raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidygrid.functions.names import contains_ci, file_name_of, folder_of, strip_ws
from tidygrid.operators.grid import lookup_cell, sheet_cells, sheet_extents
from tidygrid.operators.windows import running_totals
from tidygrid.plans import area as area_plan
from tidygrid.plans import generation as gen
from tidygrid.sources import tables

TOTAL = "total"
# Sheet rows with the hourly output of each plant: hours 1 to 24.
HOUR_ROWS = range(4, 28)


def is_total(name: str) -> Column:
    """Whether a name is that of a total; a missing name is not."""
    return F.coalesce(contains_ci(name, TOTAL), F.lit(False))


def area_demand_daily_series(area_rows: DataFrame) -> DataFrame:
    """(area, date, demand, filled): every calendar day from each area's first to its last.

    Days with rows have their mean demand. Days without any lie on the straight
    line between the nearest days that have some. Areas are told apart by
    their trimmed text in upper case.
    """
    daily = (area_rows.filter(F.col("area").isNotNull() & F.col("date").isNotNull() & F.col("demand").isNotNull())
             .groupBy(F.upper(strip_ws("area")).alias("area"), "date").agg(F.avg("demand").alias("demand")))
    following = Window.partitionBy("area").orderBy("date")
    # Each day is expanded over the gap that follows it, so gaps cost no join with a calendar.
    gaps = (daily.withColumn("next", F.lead("demand").over(following))
            .withColumn("gap", F.datediff(F.lead("date").over(following), F.col("date")))
            .withColumn("step", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("gap") - 1, F.lit(0))))))
    line = F.col("demand") + (F.col("next") - F.col("demand")) * F.col("step") / F.col("gap")
    between = F.greatest(F.least("demand", "next"), F.least(F.greatest("demand", "next"), line))
    return gaps.select("area", F.date_add("date", F.col("step")).alias("date"),
                       F.when(F.col("step") == 0, F.col("demand")).otherwise(between).alias("demand"), (F.col("step") > 0).alias("filled"))


def hourly_load_curve(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """(path, hour, date, generation_mw, plants): output of all plants per hour of the reports that the generation job takes.

    Columns named as totals are left out, columns without a name count, and
    repeated cells count once.
    """
    kept = (sheet_extents(sheets, gen.GENERATION_SHEET)
            .filter((F.col("n_rows") >= gen.MIN_ROWS) & (F.col("n_cols") > 1) & gen.considered(file_name_of("path"))).select("path"))
    plants = sheet_cells(cells, gen.GENERATION_SHEET).filter(F.col("col") >= 1)
    totals = plants.filter((F.col("row") == gen.NAME_ROW) & is_total("text")).select("path", "col")
    output = (plants.filter(F.col("row").between(HOUR_ROWS[0], HOUR_ROWS[-1]) & F.col("num").isNotNull())
              .groupBy("path", "row", "col").agg(F.max("num").alias("mw"))
              .join(kept, "path", "left_semi").join(totals, ["path", "col"], "left_anti"))
    hours = (output.groupBy("path", (F.col("row") - (HOUR_ROWS[0] - 1)).alias("hour"))
             .agg(F.sum("mw").alias("generation_mw"), F.count(F.lit(1)).alias("plants")))
    dates = lookup_cell(cells, gen.GENERATION_SHEET, gen.DATE_ROW, gen.DATE_COL).select("path", F.to_date("ts").alias("date"))
    return hours.join(dates, "path", "left").select("path", "hour", "date", "generation_mw", "plants")


def merit_order(generation: DataFrame) -> DataFrame:
    """(month, plant, position, energy_kwh, cost_per_kwh, cumulative_kwh): each month's plants from cheapest to dearest energy.

    Ties go by plant name. Plants without energy in a month are left out.
    """
    rows = gen.plant_rows(generation).filter(F.col("energy_produced_kwh").isNotNull() & F.col("fuel_cost").isNotNull())
    plants = (rows.groupBy(F.trunc("date", "month").alias("month"), strip_ws("power_plant_name").alias("plant"))
              .agg(F.sum("energy_produced_kwh").alias("energy_kwh"), F.sum("fuel_cost").alias("cost"))
              .filter("energy_kwh > 0").withColumn("cost_per_kwh", F.col("cost") / F.col("energy_kwh")))
    return (running_totals(plants, group="month", order=["cost_per_kwh", "plant"], value="energy_kwh", total="cumulative_kwh", position="position")
            .select("month", "plant", F.col("position").cast("int").alias("position"), "energy_kwh", "cost_per_kwh", "cumulative_kwh"))


def peak_forecast_error(generation: DataFrame) -> DataFrame:
    """Error of the reports' own peak forecasts per plant, month and peak (day or evening), over pairs of forecast and actual."""
    pairs = (gen.plant_rows(generation)
             .select(strip_ws("power_plant_name").alias("plant"), F.trunc("date", "month").alias("month"), F.explode(F.array(*[
                 F.struct(F.lit(peak).alias("peak"), F.col(f"{peak}_peak").alias("actual"), F.col(f"forecast_{peak}_peak").alias("forecast"))
                 for peak in ("day", "evening")])).alias("pair"))
             .select("plant", "month", "pair.*").filter("actual is not null and forecast is not null"))
    error = F.abs(F.col("forecast") - F.col("actual"))
    return pairs.groupBy("plant", "month", "peak").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("actual").alias("mean_actual_mw"), F.avg("forecast").alias("mean_forecast_mw"),
        F.avg(error).alias("mean_abs_error_mw"), F.avg(F.when(F.col("actual") > 0, 100 * error / F.col("actual"))).alias("mean_pct_error"))


def supply_generation_balance(area_rows: DataFrame, generation: DataFrame) -> DataFrame:
    """Per report, the supply stated for its areas beside the evening peak of its plants: reports that don't add up stand out.
    Totals are left out on both sides."""
    supply = area_rows.groupBy("path").agg(F.max("date").alias("date"), F.sum(F.when(~is_total("area"), F.col("supply"))).alias("supply_mw"))
    peak = generation.groupBy("path").agg(F.sum(F.when(~is_total("power_plant_name"), F.col("evening_peak"))).alias("evening_peak_mw"))
    return (supply.join(peak, "path")
            .select("path", "date", "supply_mw", "evening_peak_mw",
                    F.when(F.col("supply_mw") != 0, F.col("evening_peak_mw") / F.col("supply_mw")).alias("generation_ratio")))


def demand_forecast_inputs(area_rows: DataFrame) -> DataFrame:
    """Each area's demand per day beside what was known the day before: what a next-day forecast learns from.

    Demands exactly 1, 7 and 364 days earlier, the mean of the 28 days before,
    and the shortfall of the day before; nothing of the day itself but its
    weekday (1 for Monday), and nothing later.
    """
    daily = (area_rows.filter(F.col("area").isNotNull() & F.col("date").isNotNull())
             .groupBy(F.upper(strip_ws("area")).alias("area"), "date")
             .agg(F.avg("demand").alias("demand"), F.avg("supply").alias("supply"))
             .withColumn("day", F.datediff("date", F.lit("1970-01-01").cast("date"))))
    days = Window.partitionBy("area").orderBy("day")

    def earlier(value: Column, n: int) -> Column:
        return F.max(value).over(days.rangeBetween(-n, -n))

    return (daily.select("area", "date", "demand", (F.weekday("date") + 1).cast("int").alias("weekday"),
                         *[earlier(F.col("demand"), n).alias(f"demand_{n}d") for n in (1, 7, 364)],
                         F.avg("demand").over(days.rangeBetween(-28, -1)).alias("mean_28d"),
                         earlier(F.col("demand") - F.col("supply"), 1).alias("shortfall_1d"))
            .filter(F.col("demand").isNotNull()))


def plant_outages(generation: DataFrame) -> DataFrame:
    """Longest runs of a plant's successive report dates without energy, per folder, with the energy before and the day it came back.

    Days without a row neither end nor lengthen an outage. The windows run over
    one row per plant and day.
    """
    rows = gen.plant_rows(generation).filter(F.col("energy_produced_kwh").isNotNull())
    daily = (rows.groupBy(folder_of("path").alias("folder"), strip_ws("power_plant_name").alias("plant"), "date")
             .agg(F.max("energy_produced_kwh").alias("energy")))
    days = Window.partitionBy("folder", "plant").orderBy("date")
    # Days of one outage have equally many running days before them.
    running = (daily.withColumn("runs", F.sum(F.when(F.col("energy") > 0, 1).otherwise(0)).over(days))
               .withColumn("before", F.lag("energy").over(days)).withColumn("after", F.lead("date").over(days)))
    return (running.filter(~(F.col("energy") > 0)).groupBy("folder", "plant", "runs")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("days"),
                 F.min_by("before", "date").alias("energy_before_kwh"), F.max_by("after", "date").alias("resumed_date")).drop("runs"))


# Jobs over a folder of tables -------------------------------------------------

def _inputs(spark, data_dir):
    return tables.cells(spark, data_dir), tables.sheets(spark, data_dir)


def area_demand_daily_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_demand_daily_series(area_plan.area_demand_supply_job(spark, data_dir))


def hourly_load_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_load_curve(*_inputs(spark, data_dir))


def merit_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return merit_order(gen.plant_generation_job(spark, data_dir))


def peak_forecast_error_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_forecast_error(gen.plant_generation_job(spark, data_dir))


def supply_generation_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return supply_generation_balance(area_plan.area_demand_supply_job(spark, data_dir), gen.plant_generation_report_job(spark, data_dir))


def demand_forecast_inputs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_forecast_inputs(area_plan.area_demand_supply_job(spark, data_dir))


def plant_outages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return plant_outages(gen.plant_generation_job(spark, data_dir))
