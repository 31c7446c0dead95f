"""Jobs without an SQL statement, checked against brute-force pandas versions
computed from the same upstream rows at sf0.01, and a held-out check of
the demand forecast."""

import datetime as dt
import math
import re

import pandas as pd
import pytest

from tidygrid.operators import windows
from tidygrid.plans import analytics, area, generation, naming, registry, supply
from tidygrid.sources import tables

from helpers import cell, cells_df


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    d = f"{data_root}/sf0.01"
    cells, sheets = tables.cells(spark, d), tables.sheets(spark, d)
    pub = registry.published_registry(tables.registry_lines(spark, d))
    return {
        "dir": d, "cells": cells, "sheets": sheets, "published": pub,
        "gen": generation.plant_generation(cells, sheets)[0],
        "area": area.area_demand_supply(cells, sheets)[0],
        "pub_pd": pub.toPandas(),
    }


def _key(name):
    return re.sub(r"\s+", " ", name.strip()).lower()


def _close(a, b):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
        return (a is None or (isinstance(a, float) and math.isnan(a))) and \
               (b is None or (isinstance(b, float) and math.isnan(b)))
    return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))


def _gen_plants(inputs):
    g = inputs["gen"].toPandas()
    return g[g.power_plant_name.notna() & ~g.power_plant_name.str.lower().str.contains("total", na=False)]


def test_daily_fuel_mix_and_unregistered(inputs):
    g = _gen_plants(inputs)
    fuel_of = {_key(r.power_station): r.fuel_type for r in inputs["pub_pd"].itertuples()}
    g = g.assign(fuel=[fuel_of.get(_key(n), "unregistered") if _key(n) in fuel_of else "unregistered"
                       for n in g.power_plant_name])
    exp = g.groupby(["date", "fuel"], dropna=False).energy_produced_kwh.sum(min_count=1)
    got = {(r.date, r.fuel_type): r.energy_kwh for r in
           registry.daily_fuel_mix(inputs["gen"], inputs["published"]).collect()}
    assert len(got) == len(exp)
    for (d, f), v in exp.items():
        key = (d if not pd.isna(d) else None, f if isinstance(f, str) else None)
        assert _close(got[key], None if pd.isna(v) else v)
    un = g[g.fuel == "unregistered"]
    got_un = {r.power_plant_name: r.reports for r in
              registry.unregistered_generators(inputs["gen"], inputs["published"]).collect()}
    assert got_un == un.groupby("power_plant_name").path.nunique().to_dict()


def test_capacity_factor(inputs):
    g = _gen_plants(inputs)
    cap = {_key(r.power_station): r.present_capacity for r in inputs["pub_pd"].itertuples()}
    rows = {}
    for r in g.itertuples():
        c = cap.get(_key(r.power_plant_name))
        if c is not None and not pd.isna(c) and c > 0 and not pd.isna(r.energy_produced_kwh):
            rows[(r.path, r.col)] = r.energy_produced_kwh / (c * 1000 * 24)
    got = {(r.path, r.col): r.capacity_factor for r in
           registry.plant_capacity_factor(inputs["gen"], inputs["published"]).collect()}
    assert got.keys() == rows.keys() and all(_close(got[k], rows[k]) for k in rows)


def test_approximations_within_bounds(inputs, spark):
    rep = generation.plant_generation_report(inputs["cells"], inputs["sheets"]).toPandas()
    rep = rep[rep.power_plant_name.notna() & rep.date.notna()]
    rep = rep.assign(folder=rep.path.str.replace(r"[^/]*$", "", regex=True),
                     year=[d.year for d in rep.date])
    exact = rep.groupby(["folder", "year"]).power_plant_name.nunique().to_dict()
    approx = {(r.folder, r.year): r.approx_plants for r in generation.approx_distinct_plants(
        generation.plant_generation_report(inputs["cells"], inputs["sheets"])).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    g = inputs["gen"].toPandas()
    g = g[g.power_plant_name.notna() & g.energy_produced_kwh.notna()]
    g = g.assign(plant=g.power_plant_name.str.strip())
    for r in generation.approx_energy_quantiles(inputs["gen"]).collect():
        vals = sorted(g[g.plant == r.plant].energy_produced_kwh)
        assert r.rows == len(vals)
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            lo = sum(v < got for v in vals)
            hi = sum(v <= got for v in vals)
            target = q * len(vals)
            assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1


def test_name_clusters(inputs, spark):
    names = set(r.name for r in registry.plant_table_rows(inputs["cells"], inputs["sheets"]).collect())
    names |= set(n for n in inputs["gen"].toPandas().power_plant_name if isinstance(n, str))
    names |= set(inputs["pub_pd"].power_station)
    groups = {}
    for n in names:
        groups.setdefault(_key(n), []).append(n)
    exp = {n: min(g) for g in groups.values() for n in g}
    got = {r.name: r.cluster for r in registry.plant_name_clusters_job(spark, inputs["dir"]).collect()}
    assert got == exp


def test_upsert_and_capacity_history(inputs):
    rows = registry.label_areas(registry.plant_table_rows(inputs["cells"], inputs["sheets"])).toPandas()
    rows = rows.assign(file_name=rows.path.str.replace(r"^.*/", "", regex=True))
    latest = rows.sort_values(["file_name", "row"]).groupby("name").tail(1).set_index("name")
    got = {r.power_station: r for r in
           registry.registry_upsert_latest(inputs["published"], inputs["cells"], inputs["sheets"]).collect()}
    pub = inputs["pub_pd"].set_index("power_station")
    assert set(got) == set(latest.index) | set(pub.index)
    for name, r in got.items():
        if name in latest.index:
            assert r.source == latest.loc[name, "file_name"] and _close(r.present_capacity, latest.loc[name, "present"])
        else:
            assert r.source == "published" and _close(r.installed_capacity, pub.loc[name, "installed_capacity"])

    hist = registry.plant_capacity_history(inputs["cells"], inputs["sheets"]).toPandas()
    assert not hist.empty
    for name, h in hist.groupby("power_station"):
        h = h.sort_values("valid_from")
        assert (h.valid_from.values[1:] > h.valid_to.values[:-1]).all()
        caps = list(h.present_capacity)
        for a, b in zip(caps, caps[1:]):
            assert not (pd.isna(a) and pd.isna(b)) and (pd.isna(a) or pd.isna(b) or a != b)


def test_duplicate_copy_verification(inputs, spark):
    files = tables.archive_files(spark, inputs["dir"])
    got = naming.duplicate_copy_verification(files, inputs["cells"]).collect()
    cells = inputs["cells"].toPandas()
    sets = {p: set(map(tuple, g[["sheet", "row", "col", "text", "num", "ts"]].astype(str).values))
            for p, g in cells.groupby("path")}
    held = set(files.toPandas().path)
    assert got
    for r in got:
        assert r.has_original == (r.original_path in held)
        a, b = sets.get(r.path), sets.get(r.original_path)
        assert r.same_cells == (None if a is None or b is None else a == b)


def test_cells_of_one_large_report_are_dealt_out_when_compared(spark):
    """Without a broadcast, cells move by report and part, never by report alone."""
    files = spark.createDataFrame([("/z/a.xlsm", "a.xlsm"), ("/z/a (1).xlsm", "a (1).xlsm")], "path string, file_name string")
    cells = cells_df(spark, [cell(path, "Forecast", row, 0, row) for path in ("/z/a.xlsm", "/z/a (1).xlsm") for row in range(500)] * 2)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = naming.duplicate_copy_verification(files, cells)
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert [r.same_cells for r in got.collect()] == [True]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert re.search(r"hashpartitioning\(path#\d+, part#\d+", plan)


@pytest.mark.parametrize("job", [registry.daily_fuel_mix_job, analytics.generation_over_capacity_job, supply.merit_order_job, supply.peak_forecast_error_job, registry.plant_capacity_factor_job, generation.plant_energy_monthly_job, generation.plant_generation_job, supply.plant_outages_job, generation.top_plants_by_energy_job])
def test_generation_cells_are_not_sorted_where_they_are_scanned(spark, inputs, monkeypatch, job):
    monkeypatch.setattr(windows, "materialize", lambda df: df)  # keeps the whole plan in view
    lines = job(spark, inputs["dir"])._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = lambda line: re.search(r"[A-Za-z]", line).start()
    at = next(i for i, line in enumerate(lines) if "hashpartitioning(path#" in line and "REPARTITION_BY_COL" in line)
    scan = next(i for i in range(at, len(lines)) if "FileScan" in lines[i] and "row#" in lines[i])
    assert all(depth(line) > depth(lines[at]) and "Aggregate" not in line for line in lines[at + 1:scan + 1])


def test_file_names_are_read_once_a_report_not_once_a_cell(spark, inputs):
    plan = generation.plant_generation_job(spark, inputs["dir"])._jdf.queryExecution().optimizedPlan().toString()
    of_cells = [line for line in plan.splitlines() if "Filter" in line and " row#" in line]
    assert of_cells and not any("RLIKE" in line for line in of_cells) and "RLIKE" in plan


def test_forecast_beats_yesterday_on_held_out_days(spark):
    # A made-up weekly demand cycle with noise for two areas over twelve weeks.
    import random
    rnd = random.Random(3)
    start = dt.date(2021, 1, 4)
    rows = []
    for a, base in (("North", 500.0), ("South", 800.0)):
        for i in range(84):
            weekly = (1.0, 1.05, 1.1, 1.08, 1.02, 0.85, 0.8)[i % 7]
            rows.append((f"/z/{i}.xlsm", a, base * weekly + rnd.gauss(0, 5), base, start + dt.timedelta(days=i)))
    df = spark.createDataFrame(rows, "path string, area string, demand double, supply double, date date")
    fc = analytics.area_demand_forecast(df).filter("actual_mw is not null and history_days = 7").toPandas()
    assert len(fc) > 100
    daily = {(r[1], r[4]): r[2] for r in rows}
    naive = [abs(daily[(r.area.title(), r.forecast_date - dt.timedelta(days=1))] - r.actual_mw) for r in fc.itertuples()]
    model = [abs(r.forecast_mw - r.actual_mw) for r in fc.itertuples()]
    assert sum(model) < sum(naive)
    est = analytics.fuel_requirement_estimate(
        df, spark.createDataFrame([], "path string, col int, date date, power_plant_name string, "
                                  "energy_produced_kwh double, fuel_cost double"),
        spark.createDataFrame([], "power_station string, fuel_type string, present_capacity int"))
    assert est.count() == 0


def test_fuel_estimate_splits_forecast_energy(inputs):
    est = analytics.fuel_requirement_estimate(inputs["area"], inputs["gen"], inputs["published"]).toPandas()
    fc = analytics.area_demand_forecast(inputs["area"]).toPandas()
    need = fc.groupby("forecast_date").forecast_mw.sum() * 24 * 1000
    per_day = est.groupby("forecast_date").energy_kwh.sum()
    assert len(per_day) > 0
    for d, e in per_day.items():
        assert _close(e, need[d])


def test_coverage_by_area(inputs):
    a = inputs["area"].toPandas()
    a = a[a.date.notna()].assign(folder=lambda x: x.path.str.replace(r"[^/]*$", "", regex=True))
    exp = set()
    for folder, g in a.groupby("folder"):
        dates, present = set(g.date), set(zip(g.area, g.date))
        areas = {x for x in g.area if isinstance(x, str)}
        exp |= {(folder, ar, d) for ar in areas for d in dates if (ar, d) not in present}
    got = {(r.folder, r.area, r.date) for r in analytics.coverage_by_area(inputs["area"]).collect()}
    assert got == exp and len(got) > 0


def test_forecast_accuracy_and_over_capacity(inputs):
    fc = analytics.area_demand_forecast(inputs["area"]).toPandas()
    fc = fc[fc.actual_mw.notna()]
    fc = fc.assign(month=[d.replace(day=1) for d in fc.forecast_date],
                   err=(fc.forecast_mw - fc.actual_mw).abs())
    exp = fc.groupby(["area", "month"]).err.mean().to_dict()
    got = {(r.area, r.month): (r.mae_mw, r.days) for r in analytics.area_forecast_accuracy(inputs["area"]).collect()}
    assert got.keys() == exp.keys()
    assert all(_close(got[k][0], exp[k]) for k in exp)
    g = _gen_plants(inputs)
    cap = {_key(r.power_station): r.present_capacity for r in inputs["pub_pd"].itertuples()}
    over = {(r.path, r.col) for r in g.itertuples()
            if not pd.isna(cap.get(_key(r.power_plant_name), float("nan"))) and cap[_key(r.power_plant_name)] > 0
            and r.energy_produced_kwh > cap[_key(r.power_plant_name)] * 24000}
    got_over = {(r.path, r.col) for r in
                analytics.generation_over_capacity(inputs["gen"], inputs["published"]).collect()}
    assert got_over == over
