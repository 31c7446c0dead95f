"""Analyses over the extracted tables: shortfalls, rolling and peak demand,
area coverage, a next-day demand forecast and a fuel requirement estimate.

Every one first aggregates to (area, date) or (fuel, date) grain, which is
bounded by the calendar, and only then applies windows, so no window
partition ever holds raw report rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidygrid.functions.names import folder_of, match_key
from tidygrid.plans import area as area_plan
from tidygrid.plans import generation as gen
from tidygrid.plans import registry as reg
from tidygrid.sources import tables

ROLLING_DAYS = 7


def _day_number(c: str) -> F.Column:
    return F.datediff(F.col(c), F.lit("1970-01-01").cast("date"))


def area_daily_shortfall(area_rows: DataFrame) -> DataFrame:
    """Unserved demand (demand minus supply) per report date and area."""
    rows = area_rows.filter(F.col("date").isNotNull() & F.col("demand").isNotNull()
                            & F.col("supply").isNotNull())
    return (rows.groupBy("date", "area")
            .agg(F.sum(F.col("demand") - F.col("supply")).alias("shortfall_mw"),
                 F.count(F.lit(1)).alias("reports")))


def daily_area_demand(area_rows: DataFrame) -> DataFrame:
    """Mean demand per area and report date over all reports of that date."""
    return (area_rows.filter(F.col("date").isNotNull())
            .groupBy("area", "date").agg(F.avg("demand").alias("demand")))


def area_demand_rolling(area_rows: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Trailing ``days``-day mean of the daily demand per area, over the
    dates present in the window."""
    daily = daily_area_demand(area_rows).withColumn("_d", _day_number("date"))
    w = Window.partitionBy("area").orderBy("_d").rangeBetween(-(days - 1), 0)
    return daily.select("area", "date", F.avg("demand").over(w).alias(f"mean_{days}d"),
                        F.count(F.lit(1)).over(w).cast("int").alias("days"))


def area_peak_demand_monthly(area_rows: DataFrame) -> DataFrame:
    """Highest demand per area and month, and the earliest day reaching it."""
    rows = area_rows.filter(F.col("date").isNotNull() & F.col("demand").isNotNull())
    best = F.max(F.struct(F.col("demand"), (-_day_number("date")).alias("nd")))
    return (rows.groupBy("area", F.trunc("date", "month").alias("month"))
            .agg(best.alias("b"))
            .select("area", "month", F.col("b.demand").alias("peak_mw"),
                    F.date_add(F.lit("1970-01-01").cast("date"), -F.col("b.nd")).alias("peak_date")))


def coverage_by_area(area_rows: DataFrame) -> DataFrame:
    """Per folder and area, the folder's report dates without a row for that
    area.

    Per (folder, date) the areas present are subtracted from the folder's
    set of area labels, and only the difference is exploded, so the work
    follows the missing rows, not every (area, date) pair. Both sets hold
    distinct area labels, which the report layout bounds (nine areas and
    their spellings), not the number of reports.
    """
    # Every dated row makes its date a report date of the folder; only
    # non-null area texts are areas (collect_set skips nulls).
    rows = (area_rows.filter(F.col("date").isNotNull())
            .select(folder_of("path").alias("folder"), "area", "date"))
    per_day = rows.groupBy("folder", "date").agg(F.collect_set("area").alias("_present"))
    per_folder = rows.groupBy("folder").agg(F.collect_set("area").alias("_all"))
    return (per_day.join(per_folder, "folder")
            .select("folder", F.explode(F.array_except("_all", "_present")).alias("area"), "date"))


def area_demand_forecast(area_rows: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """One-step-ahead demand forecast per area for the day after every
    report date: the mean of the trailing week blended with the value one
    week before the target day (same weekday), the mean alone when that day
    is missing. ``actual_mw`` holds the observed demand of the target day
    where the history has it, so the forecast can be scored. Spellings of an
    area that differ in case and white space are one area, in lower case."""
    daily = daily_area_demand(area_rows.withColumn("area", match_key("area"))).filter(F.col("demand").isNotNull()).withColumn("_d", _day_number("date"))
    w = Window.partitionBy("area").orderBy("_d")
    trailing = F.avg("demand").over(w.rangeBetween(-(days - 1), 0))
    seasonal = F.first("demand").over(w.rangeBetween(-(days - 1), -(days - 1)))
    base = daily.select("area", "_d", trailing.alias("trailing"), seasonal.alias("seasonal"),
                        F.count(F.lit(1)).over(w.rangeBetween(-(days - 1), 0)).alias("history_days"),
                        F.first("demand").over(w.rangeBetween(1, 1)).alias("actual_mw"))
    fc = F.when(F.col("seasonal").isNotNull(), 0.5 * F.col("trailing") + 0.5 * F.col("seasonal")) \
        .otherwise(F.col("trailing"))
    return base.select("area", F.date_add(F.lit("1970-01-01").cast("date"), F.col("_d") + 1).alias("forecast_date"),
                       fc.alias("forecast_mw"), F.col("history_days").cast("int").alias("history_days"), "actual_mw")


def fuel_requirement_estimate(area_rows: DataFrame, generation: DataFrame, published: DataFrame) -> DataFrame:
    """Energy and fuel cost per fuel type needed to meet forecast demand.

    The forecast total demand of a day (sum over areas, MW) is turned into
    energy (MW x 24 h x 1000 = kWh) and split over fuel types by their share
    of the energy generated in the trailing week; each share is priced at
    that fuel's fuel cost per kWh over the same week."""
    fc = (area_demand_forecast(area_rows).groupBy("forecast_date")
          .agg(F.sum("forecast_mw").alias("demand_mw")))
    m = reg.matched_generation(generation, published).filter(F.col("date").isNotNull())
    fuel = F.when(F.col("r_power_station").isNull(), F.lit("unregistered")).otherwise(F.col("r_fuel_type"))
    daily = (m.groupBy("date", fuel.alias("fuel_type"))
             .agg(F.sum("energy_produced_kwh").alias("e"), F.sum("fuel_cost").alias("c"))
             .withColumn("_d", _day_number("date")))
    # Each day counts for the seven days after it, so a fuel without a row on the last day keeps its share.
    week = (daily.withColumn("_t", F.explode(F.sequence(F.col("_d") + 1, F.col("_d") + ROLLING_DAYS)))
            .groupBy("fuel_type", "_t").agg(F.sum("e").alias("we"), F.sum("c").alias("wc")))
    total = F.sum("we").over(Window.partitionBy("_t"))
    mix = week.select("fuel_type", "_t", F.try_divide(F.col("we"), total).alias("share"),
                      F.when(F.col("we") > 0, F.try_divide(F.col("wc"), F.col("we"))).alias("cost_per_kwh"))
    need = fc.select(_day_number("forecast_date").alias("_t"), "forecast_date",
                     (F.col("demand_mw") * 24 * 1000).alias("demand_kwh"))
    return (need.join(mix, "_t")
            .select("forecast_date", "fuel_type", (F.col("demand_kwh") * F.col("share")).alias("energy_kwh"),
                    (F.col("demand_kwh") * F.col("share") * F.col("cost_per_kwh")).alias("fuel_cost_estimate")))


def area_forecast_accuracy(area_rows: DataFrame) -> DataFrame:
    """Error of the one-step demand forecast per area and month of the target
    day, over target days with an observed demand: mean absolute error (MW),
    mean absolute percentage error (%) and the number of days scored."""
    fc = area_demand_forecast(area_rows).filter(F.col("actual_mw").isNotNull())
    err = F.abs(F.col("forecast_mw") - F.col("actual_mw"))
    pct = F.try_divide(err, F.abs(F.col("actual_mw"))) * 100
    return (fc.groupBy("area", F.trunc("forecast_date", "month").alias("month"))
            .agg(F.avg(err).alias("mae_mw"), F.avg(pct).alias("mape_pct"),
                 F.count(F.lit(1)).alias("days")))


def generation_over_capacity(generation: DataFrame, published: DataFrame) -> DataFrame:
    """Generation rows of registered plants whose energy exceeds what the
    plant's present capacity can give in a day (MW x 24 h x 1000 kWh): a
    plausibility check before energy feeds a fuel estimate."""
    matched = reg.matched_generation(generation, published)
    limit = F.col("r_present_capacity") * F.lit(24 * 1000.0)
    return (matched.filter((F.col("r_present_capacity") > 0) & (F.col("energy_produced_kwh") > limit))
            .select("path", "col", "date", F.col("r_power_station").alias("power_station"),
                    "energy_produced_kwh", limit.alias("max_kwh"),
                    F.try_divide(F.col("energy_produced_kwh"), limit).alias("ratio")))


# Jobs over a folder of tables -------------------------------------------------

def _area_rows(spark, data_dir):
    return area_plan.area_demand_supply_job(spark, data_dir)


def area_daily_shortfall_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_daily_shortfall(_area_rows(spark, data_dir))


def area_demand_rolling_7d_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_demand_rolling(_area_rows(spark, data_dir))


def area_peak_demand_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_peak_demand_monthly(_area_rows(spark, data_dir))


def coverage_by_area_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage_by_area(_area_rows(spark, data_dir))


def area_demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_demand_forecast(_area_rows(spark, data_dir))


def fuel_requirement_estimate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fuel_requirement_estimate(_area_rows(spark, data_dir), gen.plant_generation_job(spark, data_dir),
                                     reg.published_registry(tables.registry_lines(spark, data_dir)))


def area_forecast_accuracy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_forecast_accuracy(_area_rows(spark, data_dir))


def generation_over_capacity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return generation_over_capacity(gen.plant_generation_job(spark, data_dir),
                                    reg.published_registry(tables.registry_lines(spark, data_dir)))
