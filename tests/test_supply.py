"""Supply jobs on small made-up tables, where the stored archive has too few gaps, ties and outages."""

import datetime as dt
import random

from tidygrid.operators.windows import running_totals
from tidygrid.plans import supply
from tidygrid.schemas import AREA, GENERATION

from helpers import cell, cells_df, collect_set, extents, sheets_df

D = dt.date


def test_running_totals_equal_a_plain_loop(spark):
    rng = random.Random(1)
    rows = [("hot" if i % 3 else rng.choice(["a", "b", None]), rng.randrange(50), i, rng.randrange(100)) for i in range(3000)]
    got = running_totals(spark.createDataFrame(rows, "g string, cost int, id int, v long").repartition(9),
                         group="g", order=["cost", "id"], value="v", total="t", position="p").collect()
    want, last = {}, {}
    for g, _, i, v in sorted(rows, key=lambda r: (str(r[0]), r[1], r[2])):
        last[g] = (last.get(g, (0, 0))[0] + v, last.get(g, (0, 0))[1] + 1)
        want[i] = last[g]
    assert {r.id: (r.t, r.p) for r in got} == want


def test_daily_series_fills_gaps_in_between(spark):
    rows = [("/1", " North ", 10.0, None, D(2021, 1, 1)), ("/2", "NORTH", 30.0, None, D(2021, 1, 1)), ("/3", "north", 50.0, None, D(2021, 1, 4)),
            ("/4", "North", None, 1.0, D(2021, 1, 3)), ("/5", None, 9.0, None, D(2021, 1, 2)), ("/6", "South", 7.0, None, D(2021, 3, 1))]
    got = collect_set(supply.area_demand_daily_series(spark.createDataFrame(rows, AREA)))
    assert got == [("NORTH", D(2021, 1, 1), 20.0, False), ("NORTH", D(2021, 1, 2), 30.0, True), ("NORTH", D(2021, 1, 3), 40.0, True),
                   ("NORTH", D(2021, 1, 4), 50.0, False), ("SOUTH", D(2021, 3, 1), 7.0, False)]


def _generation(spark, rows):
    return spark.createDataFrame([(p, c, d, n, e, f, None, None, None, None) for p, c, d, n, e, f in rows], GENERATION)


def test_merit_order_with_ties(spark):
    rows = [("/a", 1, D(2021, 1, 1), "B", 10.0, 20.0), ("/a", 2, D(2021, 1, 2), " B", 10.0, 20.0), ("/a", 3, D(2021, 1, 1), "A", 5.0, 10.0),
            ("/a", 4, D(2021, 1, 1), "C", 8.0, 4.0), ("/a", 5, D(2021, 1, 1), "Total", 99.0, 1.0), ("/a", 6, D(2021, 1, 1), "Z", 0.0, 1.0),
            ("/a", 7, D(2021, 2, 1), "A", 3.0, 3.0), ("/a", 8, D(2021, 1, 1), "N", 3.0, None)]
    got = collect_set(supply.merit_order(_generation(spark, rows)), "month", "position", "plant", "cost_per_kwh", "cumulative_kwh")
    assert got == [(D(2021, 1, 1), 1, "C", 0.5, 8.0), (D(2021, 1, 1), 2, "A", 2.0, 13.0), (D(2021, 1, 1), 3, "B", 2.0, 33.0),
                   (D(2021, 2, 1), 1, "A", 1.0, 3.0)]


def test_outages(spark):
    energy = [5.0, 0.0, 0.0, 7.0, 0.0, None, 0.0]
    rows = [("/z/r.xlsm", 1, D(2021, 1, 1) + dt.timedelta(days=2 * i), "P ", e, None) for i, e in enumerate(energy)]
    rows += [("/z/copy.xlsm", 1, D(2021, 1, 3), "P", 0.0, None), ("/y/r.xlsm", 1, D(2021, 1, 3), "P", 1.0, None)]
    assert collect_set(supply.plant_outages(_generation(spark, rows))) == [
        ("/z/", "P", D(2021, 1, 3), D(2021, 1, 5), 2, 5.0, D(2021, 1, 7)), ("/z/", "P", D(2021, 1, 9), D(2021, 1, 13), 2, 7.0, None)]


def test_hourly_curve_masks_totals_and_folds_copies(spark):
    path, sheet = "/z/2021-01-02.xlsm", "YesterdayGen"
    rows = [cell(path, sheet, 1, 0, dt.datetime(2021, 1, 1)), cell(path, sheet, 2, 1, "A"), cell(path, sheet, 2, 3, "Grand TOTAL"),
            cell(path, sheet, 4, 1, 10), cell(path, sheet, 4, 1, 10), cell(path, sheet, 4, 2, 2.5), cell(path, sheet, 4, 3, 12.5),
            cell(path, sheet, 5, 1, "N/A"), cell(path, sheet, 27, 2, 0), cell(path, sheet, 28, 1, 9), cell(path, sheet, 35, 1, 1)]
    early = [(p.replace("2021", "2018"), *rest) for p, *rest in rows]
    got = supply.hourly_load_curve(cells_df(spark, rows + early), sheets_df(spark, extents(rows + early)))
    assert collect_set(got, "path", "hour", "date", "generation_mw", "plants") == [
        (path, 1, D(2021, 1, 1), 12.5, 2), (path, 24, D(2021, 1, 1), 0.0, 1)]


def test_forecast_inputs_know_nothing_later(spark):
    rng = random.Random(4)
    rows = [(f"/{i}", "North", float(rng.randrange(90)), float(rng.randrange(90)), D(2020, 1, 1) + dt.timedelta(days=i)) for i in range(400) if i % 5]
    full = collect_set(supply.demand_forecast_inputs(spark.createDataFrame(rows, AREA)))
    cut = D(2020, 12, 31)
    part = collect_set(supply.demand_forecast_inputs(spark.createDataFrame([r for r in rows if r[4] <= cut], AREA)))
    assert part == [r for r in full if r[1] <= cut] and any(r[6] is not None for r in full)
