"""The demand forecast and the fuel estimate on hand-made rows."""

import datetime as dt

from tidygrid.plans import analytics
from tidygrid.schemas import AREA

DAY = dt.date(2021, 3, 1)


def _days(*areas):
    return [("/z/a.xlsm", area, 10.0, 10.0, DAY) for area in areas]


def test_spellings_of_an_area_are_one_series(spark):
    rows = spark.createDataFrame(_days("Lowfield", "LOWFIELD ") + [("/z/b.xlsm", "lowfield", 14.0, 1.0, DAY + dt.timedelta(1))], AREA)
    got = {r.forecast_date: r for r in analytics.area_demand_forecast(rows).collect()}
    assert len(got) == 2
    first = got[DAY + dt.timedelta(1)]
    assert (first.area, first.forecast_mw, first.actual_mw) == ("lowfield", 10.0, 14.0)


def test_fuel_without_a_row_on_the_last_day_keeps_its_share(spark):
    area_rows = spark.createDataFrame([("/z/a.xlsm", "North", 10.0, 10.0, DAY + dt.timedelta(1))], AREA)
    generation = spark.createDataFrame(
        [("/z/a.xlsm", 1, DAY, "Gas One", 300.0, 30.0), ("/z/a.xlsm", 2, DAY + dt.timedelta(1), "Coal One", 100.0, 20.0)],
        "path string, col int, date date, power_plant_name string, energy_produced_kwh double, fuel_cost double")
    published = spark.createDataFrame([("Gas One", "gas", 5), ("Coal One", "coal", 5)],
                                      "power_station string, fuel_type string, present_capacity int")
    got = {r.fuel_type: (r.energy_kwh, r.fuel_cost_estimate)
           for r in analytics.fuel_requirement_estimate(area_rows, generation, published).collect()}
    assert got == {"gas": (180_000.0, 18_000.0), "coal": (60_000.0, 12_000.0)}
