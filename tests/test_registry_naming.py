"""Plant registry (area labels, first seen, published CSV) and file-name audits."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidygrid.plans import naming, registry
from tidygrid.sources.registry import parse_registry_lines

from helpers import cell, cells_df, collect_set, extents, sheets_df

FC = "Forecast"


def plant_table(path, names, start=6, width=6):
    rows = [cell(path, FC, 4, 0, "Name of Power Station"), cell(path, FC, 0, width - 1, "x")]
    for i, n in enumerate(names):
        r = start + i
        if n is None:
            rows.append(cell(path, FC, r, 1, "Gas"))
            continue
        rows += [cell(path, FC, r, 0, n), cell(path, FC, r, 1, "Gas"), cell(path, FC, r, 2, "IPP"),
                 cell(path, FC, r, 3, 100 + i), cell(path, FC, r, 4, 90 + i)]
    return rows


FIXTURE_NAMES = ["Alpha", "North Area Total", "Beta", None, "Beta", "Totalgas 20 MW",
                 "South area total", "Grand Total", "Prepared by"]


def test_area_labels_both_directions(spark):
    rows = plant_table("/z/2020-01-01.xlsm", FIXTURE_NAMES)
    cells, sheets = cells_df(spark, rows), sheets_df(spark, extents(rows))
    fwd = collect_set(registry.area_labels(cells, sheets, "forward"), "row", "name", "area")
    bwd = collect_set(registry.area_labels(cells, sheets, "backward"), "row", "name", "area")
    assert fwd == [(6, "Alpha", None), (8, "Beta", "North"), (10, "Beta", "North"), (14, "Prepared by", "South")]
    assert bwd == [(6, "Alpha", "North"), (8, "Beta", "South"), (10, "Beta", "South"), (14, "Prepared by", None)]


def test_area_labels_across_buckets(spark):
    rows = plant_table("/z/2020-01-01.xlsm", ["P0", "East area total"] + [f"P{i}" for i in range(1, 30)])
    cells, sheets = cells_df(spark, rows), sheets_df(spark, extents(rows))
    t = registry.plant_table_rows(cells, sheets)
    from tidygrid.operators.windows import carry_group_label
    from tidygrid.functions.names import clean_area_label, contains_ci
    marker = F.when(contains_ci("name", "area total"), clean_area_label("name"))
    small = carry_group_label(t, key="path", order="row", marker_label=marker, out="area", bucket_rows=4)
    big = carry_group_label(t, key="path", order="row", marker_label=marker, out="area")
    assert collect_set(small, "row", "area") == collect_set(big, "row", "area")


def test_first_seen_registry_and_log(spark):
    first = plant_table("/z/2020-01-01.xlsm", FIXTURE_NAMES)
    later = plant_table("/z/2020-01-02.xlsm", ["Alpha", "Alpha ", "Gamma"])
    ignored = plant_table("/z/2019-12-31.XLSM", ["Delta"])
    rows = first + later + ignored
    cells, sheets = cells_df(spark, rows), sheets_df(spark, extents(rows))
    reg = registry.plant_registry(cells, sheets)
    got = collect_set(reg, "power_station", "file_name", "row")
    assert got == [("Alpha", "2020-01-01.xlsm", 6), ("Alpha ", "2020-01-02.xlsm", 7),
                   ("Beta", "2020-01-01.xlsm", 8), ("Beta", "2020-01-01.xlsm", 10),
                   ("Gamma", "2020-01-02.xlsm", 8), ("Prepared by", "2020-01-01.xlsm", 14)]
    assert registry.plant_first_seen_log(reg).count() == 6


def test_incremental_batches_equal_full_run(spark):
    reports = [plant_table(f"/z/2020-01-0{d}.xlsm", names) for d, names in
               [(1, ["A", "B"]), (2, ["B", "C", "C"]), (3, ["A", "D"]), (4, ["E", "D"])]]
    known = spark.createDataFrame([("B",)], "power_station string")
    all_rows = [r for rep in reports for r in rep]
    full = registry.plant_registry(cells_df(spark, all_rows), sheets_df(spark, extents(all_rows)), known)
    seen = known
    parts = []
    for rep in reports:
        part = registry.plant_registry(cells_df(spark, rep), sheets_df(spark, extents(rep)), seen)
        parts += part.collect()
        seen = seen.unionByName(part.select("power_station"))
    def key(r):
        return (r.power_station, r.file_name, r.row)

    assert sorted(map(key, full.collect())) == sorted(map(key, parts))


def test_registry_csv_lines(spark):
    # Made-up registry lines with the published file's traits.
    lines = ["power_station,area,fuel_type,installed_capacity,present_capacity,producer\r",
             "Alpha Power Station ,North,Gas,150,140,IPP\r",
             "Beta  Unit-2,North,\"Gas, HSD\",100,,\r",
             "\"Gamma \"\"New\"\"\",South,0,,,NGC\r",
             "Delta,,,50,50,N G C\r"]
    df = spark.createDataFrame(list(enumerate(lines, 1)), "line_no int, line string")
    reg = parse_registry_lines(df)
    assert sorted(collect_set(reg), key=str) == sorted([
        ("Alpha Power Station ", "North", "Gas", 150, 140, "IPP"),
        ("Beta  Unit-2", "North", "Gas, HSD", 100, None, None),
        ('Gamma "New"', "South", "0", None, None, "NGC"),
        ("Delta", None, None, 50, 50, "N G C")], key=str)
    by_area = collect_set(registry.registry_capacity_by_area(reg), "area", "plants", "installed_mw", "present_mw")
    assert sorted(by_area, key=str) == sorted([("North", 2, 250, 140), ("South", 1, 0, 0), (None, 1, 50, 50)], key=str)


def _files(spark, names, folder="/z/daily/"):
    rows = [(folder + n, n, 10, dt.datetime(2021, 1, 1)) for n in names]
    return spark.createDataFrame(rows, "path string, file_name string, length long, modified_at timestamp_ntz")


def _overrides(spark):
    return spark.createDataFrame(
        [(1, "Daily Report 13-10-2024.xlsm", "2024-11-13.xlsm"), (2, "Daily Report.xlsm", "2022-01-01.xlsm"),
         (3, "Daily Report.xlsm", "2022-04-25.xlsm")], "entry_no int, file_name string, target_name string")


def test_rename_plan_actions(spark):
    names = ["2021-13-45.xlsm", "daily_report_05.3.21.xls", "Daily Report 0503-2022.xlsm",
             "Daily Report 05-03-69.xlsm", "Daily Report 29-02-2023.xlsm", "Daily Report 2021-03-05.xlsm",
             "Daily Report 5-3-2021.xlsm", "Daily Report 31-04-2021.xlsm", "Daily Report 05-03-2021 (1).xlsm",
             "2021-03-05(2).xlsm", "Daily Report 13-10-2024.xlsm", "Daily Report.xlsm"]
    plan = naming.rename_plan(_files(spark, names), _overrides(spark))
    got = {r.file_name: (r.action, r.target_name) for r in plan.collect()}
    assert got == {
        "2021-13-45.xlsm": ("keep", None),
        "daily_report_05.3.21.xls": ("rename", "2021-03-05.xls"),
        "Daily Report 0503-2022.xlsm": ("rename", "2022-03-05.xlsm"),
        "Daily Report 05-03-69.xlsm": ("rename", "1969-03-05.xlsm"),
        "Daily Report 29-02-2023.xlsm": ("rename", "2020-02-29.xlsm"),
        "Daily Report 2021-03-05.xlsm": ("rename", "2005-03-21.xlsm"),
        "Daily Report 5-3-2021.xlsm": ("unparsed", None),
        "Daily Report 31-04-2021.xlsm": ("unparsed", None),
        "Daily Report 05-03-2021 (1).xlsm": ("duplicate", None),
        "2021-03-05(2).xlsm": ("duplicate", None),
        "Daily Report 13-10-2024.xlsm": ("override", "2024-11-13.xlsm"),
        "Daily Report.xlsm": ("override", "2022-04-25.xlsm"),
    }


def test_rename_collisions(spark):
    names = ["2021-03-05.xlsm", "Daily Report 05-03-2021.xlsm", "Daily Report 0503-2021.xlsm",
             "daily_report_05.3.21.xls", "Daily Report 06-03-2021.xlsm", "Daily Report 06.03.2021.xlsm"]
    files = _files(spark, names).unionByName(_files(spark, ["Daily Report 06-03-2021.xlsm"], "/other/"))
    plan = {(r.path, r.action) for r in naming.rename_plan(files, _overrides(spark)).collect()}
    assert ("/z/daily/Daily Report 05-03-2021.xlsm", "collision") in plan
    assert ("/z/daily/Daily Report 0503-2021.xlsm", "collision") in plan
    assert ("/z/daily/daily_report_05.3.21.xls", "rename") in plan
    # The smallest name gets a free target that several files claim.
    assert ("/z/daily/Daily Report 06-03-2021.xlsm", "rename") in plan
    assert ("/z/daily/Daily Report 06.03.2021.xlsm", "collision") in plan
    assert ("/other/Daily Report 06-03-2021.xlsm", "rename") in plan
    coll = collect_set(naming.rename_collisions(files, _overrides(spark)), "path", "target_name")
    assert len(coll) == 4 and all(t in ("2021-03-05.xlsm", "2021-03-06.xlsm") for _, t in coll)


def test_standard_names_have_no_messy_date(spark):
    files = _files(spark, ["2020-05-29.xlsm", "Daily Report 2021-03-05.xlsm", "Daily Report 05-03-2021 (1).xlsm"])
    got = collect_set(naming.dmy_name_dates(files), "file_name", "name_date")
    assert got == [("Daily Report 05-03-2021 (1).xlsm", dt.date(2021, 3, 5)), ("Daily Report 2021-03-05.xlsm", dt.date(2005, 3, 21))]


def test_coverage_fixture(spark):
    files = _files(spark, ["2020-02-27.xlsm", "2020-02-27.xls", "x_2020.03.01.txt", "2020_03_03.xlsm",
                           "2020-02-30.xlsm", "notes.txt"])
    assert collect_set(naming.coverage_span(files), "start_date", "end_date") == [
        (dt.date(2020, 2, 27), dt.date(2020, 3, 3))]
    assert collect_set(naming.coverage_missing_days(files), "missing_date") == [
        (dt.date(2020, 2, 28),), (dt.date(2020, 2, 29),), (dt.date(2020, 3, 2),)]
    assert collect_set(naming.coverage_rejects(files), "file_name", "reason") == [("2020-02-30.xlsm", "invalid_date")]
    one = _files(spark, ["2020-01-01.xlsm"])
    assert naming.coverage_missing_days(one).count() == 0
    assert naming.coverage_span(_files(spark, ["notes.txt"])).count() == 0


@settings(max_examples=5, deadline=None)
@given(st.sets(st.integers(min_value=0, max_value=60), min_size=1, max_size=25))
def test_missing_plus_present_is_span(spark, offsets):
    base = dt.date(2020, 2, 1)
    names = [f"{(base + dt.timedelta(days=o)).isoformat()}.xlsm" for o in offsets]
    files = _files(spark, names + names[:2])
    span = naming.coverage_span(files).first()
    missing = naming.coverage_missing_days(files).count()
    assert missing + len(offsets) == (span.end_date - span.start_date).days + 1


def test_late_downloads_and_listing(spark):
    rows = [("/z/daily/2021-01-01.xlsm", "2021-01-01.xlsm", 5, dt.datetime(2021, 1, 9, 0, 0)),
            ("/z/daily/2021-01-02.xlsm", "2021-01-02.xlsm", 5, dt.datetime(2021, 1, 9, 23, 59)),
            ("/z/daily/sub/2021-01-03.xlsm", "2021-01-03.xlsm", 0, dt.datetime(2021, 1, 3)),
            ("/z/daily/~$lock.xlsm", "~$lock.xlsm", 0, dt.datetime(2021, 1, 3))]
    files = spark.createDataFrame(rows, "path string, file_name string, length long, modified_at timestamp_ntz")
    assert collect_set(naming.late_downloads(files), "path", "lag_days") == [("/z/daily/2021-01-01.xlsm", 8)]
    assert [r.file_name for r in naming.archive_listing(files, "/z/daily").collect()] == \
        ["2021-01-01.xlsm", "2021-01-02.xlsm", "~$lock.xlsm"]


def test_registry_changes(spark):
    def report(day, plants):
        path = f"/z/2020-01-{day:02d}.xlsm"
        rows = [cell(path, FC, 1, 1, dt.datetime(2020, 1, day)), cell(path, FC, 0, 5, "x")]
        for i, (n, fuel, present) in enumerate(plants):
            r = 6 + i
            rows += [cell(path, FC, r, 0, n), cell(path, FC, r, 1, fuel), cell(path, FC, r, 3, 100)]
            if present is not None:
                rows.append(cell(path, FC, r, 4, present))
        return rows
    rows = (report(1, [("A", "Gas", 90), ("B", "Coal", None)]) + report(2, [("A", "Gas", 90), ("B", "Coal", None)])
            + report(3, [("A", "HFO", 80), ("B", "Coal", 50)]) + report(4, [("A", "HFO", 80)]))
    got = collect_set(registry.registry_changes(cells_df(spark, rows), sheets_df(spark, extents(rows))),
                      "power_station", "date", "prev_date", "changed")
    assert got == [("A", dt.date(2020, 1, 3), dt.date(2020, 1, 2), ["fuel_type", "present_capacity"]),
                   ("B", dt.date(2020, 1, 3), dt.date(2020, 1, 2), ["present_capacity"])]
