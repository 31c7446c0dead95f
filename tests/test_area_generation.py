"""Area block and generation transpose on small hand-built reports."""

import datetime as dt

from tidygrid.plans import area, generation
from tidygrid.plans.quality import archive_rejects, report_layout_validation

from helpers import cell, cells_df, collect_set, extents, sheets_df

FC, YG = "Forecast", "YesterdayGen"


def forecast(path, anchor=10, label="Area wise Demand", date=dt.datetime(2021, 3, 4), date_row=2,
             width=13, block=None, extra=()):
    rows = [cell(path, FC, 1, 1, dt.datetime(2021, 3, 5))]
    if date_row is not None:
        rows.append(cell(path, FC, date_row, 2, "Max Demand (Yesterday)"))
        if date is not None:
            rows.append(cell(path, FC, date_row, 3, date))
    if label:
        rows.append(cell(path, FC, anchor, 9, label))
    rows.append(cell(path, FC, anchor + 2, 9, "Area"))
    block = block if block is not None else [(f"A{i}", 100.0 + i, 90.0 + i, 10.0) for i in range(10)]
    for i, (a, d, s, l) in enumerate(block):
        r = anchor + 3 + i
        for c, v in ((9, a), (10, d), (11, s), (12, l)):
            if v is not None and c < width:
                rows.append(cell(path, FC, r, c, v))
    rows.append(cell(path, FC, 0, width - 1, "x"))
    rows.extend(extra)
    return rows


def run_area(spark, rows):
    cells = cells_df(spark, rows)
    sheets = sheets_df(spark, extents(rows))
    table, rejects = area.area_demand_supply(cells, sheets)
    return table, rejects


def test_full_block_takes_nine_rows_without_loadshed(spark):
    table, rejects = run_area(spark, forecast("/z/2021-03-05.xlsm"))
    rows = table.collect()
    assert len(rows) == 9 and table.columns == ["path", "area", "demand", "supply", "date"]
    assert {r.area for r in rows} == {f"A{i}" for i in range(9)}
    assert {r.date for r in rows} == {dt.date(2021, 3, 4)}
    assert rejects.count() == 0


def test_topmost_label_in_any_case(spark):
    extra = [cell("/z/a.xlsm", FC, 40, 9, "AREA WISE DEMAND (again)")]
    table, _ = run_area(spark, forecast("/z/a.xlsm", anchor=12, label="area wise DEMAND", extra=extra))
    assert table.count() == 9


def test_blank_rows_dropped_area_only_kept(spark):
    block = [("A", 1.0, 1.0, 0.0), (None, None, None, 5.0), ("B", None, None, None)] + \
            [(f"C{i}", 1.0, 1.0, 0.0) for i in range(6)]
    table, _ = run_area(spark, forecast("/z/a.xlsm", block=block))
    got = collect_set(table, "area", "demand")
    assert len(got) == 8 and ("B", None) in got


def test_rejects_and_dates(spark):
    rows = (forecast("/z/no_label.xlsm", label=None)
            + forecast("/z/narrow.xlsm", width=11)
            + forecast("/z/no_yesterday.xlsm", date_row=None)
            + forecast("/z/blank_date.xlsm", date=None)
            + forecast("/z/bad_date.xlsm", date="see note")
            + forecast("/z/text_date.xlsm", date="13/03/2021")
            + forecast("/z/ignored.xls")
            + [cell("/z/gen_only.xlsm", YG, 0, 0, "x")])
    table, rejects = run_area(spark, rows)
    got = collect_set(rejects, "path", "stage", "reason")
    assert got == [("/z/bad_date.xlsm", "date", "bad_report_date"),
                   ("/z/blank_date.xlsm", "date", "bad_report_date"),
                   ("/z/gen_only.xlsm", "sheet", "no_forecast"),
                   ("/z/narrow.xlsm", "layout", "too_few_columns"),
                   ("/z/no_label.xlsm", "layout", "no_area_anchor")]
    dates = dict(collect_set(table.select("path", "date").distinct(), "path", "date"))
    assert dates == {"/z/no_yesterday.xlsm": None, "/z/text_date.xlsm": dt.date(2021, 3, 13)}


def test_marker_and_date_text_as_people_write_them(spark):
    texts = {"2020-06-14 00:00:00": dt.date(2020, 6, 14), "25-12-2020": dt.date(2020, 12, 25), "25.12.2020": dt.date(2020, 12, 25),
             "3/4/2020 12:30 PM": dt.date(2020, 3, 4), "4-Mar-2021 0:00": dt.date(2021, 3, 4), "14 o'clock": None}
    rows = []
    for i, text in enumerate(texts):
        rows += [(*r[:4], r[4].replace("(Yesterday)", "(YESTERDAY)"), *r[5:]) for r in forecast(f"/z/{i}.xlsm", date=text)]
    table, rejects = run_area(spark, rows)
    got = {r.path: r.date for r in table.collect()}
    assert got == {f"/z/{i}.xlsm": d for i, d in enumerate(texts.values()) if d}
    assert [r.path for r in rejects.collect()] == ["/z/5.xlsm"]
    # The list of anchor rows names the marker as it is spelt in the layout.
    assert {r.yesterday_row for r in area.report_anchor_rows(cells_df(spark, rows), sheets_df(spark, extents(rows))).collect()} == {None}


def test_repeated_cells_count_once(spark):
    rows = forecast("/z/a.xlsm")
    table, _ = run_area(spark, rows + rows)
    assert table.count() == 9


def generation_sheet(path, n_cols=4, date=dt.datetime(2021, 3, 5), n_rows=36, total=True):
    rows = [cell(path, YG, 1, 0, date)] if date is not None else []
    for c in range(1, n_cols):
        if c == 2:
            continue  # a blank plant column
        name = "Total" if (total and c == n_cols - 1) else f"Plant {c} "
        rows.append(cell(path, YG, 2, c, name))
        for i, r in enumerate(range(30, min(36, n_rows))):
            rows.append(cell(path, YG, r, c, float(c * 10 + i)))
    rows.append(cell(path, YG, n_rows - 1, 0, "end"))
    return rows


def run_generation(spark, rows, sheet_rows=None):
    cells = cells_df(spark, rows)
    sheets = sheets_df(spark, sheet_rows or extents(rows))
    return generation.plant_generation(cells, sheets)


def test_generation_columns_and_names(spark):
    table, rejects = run_generation(spark, generation_sheet("/z/2019-01-01.xlsm", n_cols=5))
    rows = sorted(table.collect(), key=lambda r: r.col)
    assert [r.col for r in rows] == [1, 2, 3, 4]
    assert rows[1].power_plant_name is None and rows[1].energy_produced_kwh is None
    assert rows[0].power_plant_name == "Plant 1 " and rows[3].power_plant_name == "Total"
    assert rows[0].forecast_evening_peak == 15.0 and rows[0].date == dt.date(2021, 3, 5)
    assert rejects.count() == 0


def test_generation_name_and_size_rules(spark):
    rows = (generation_sheet("/z/2019-01-01.xlsm") + generation_sheet("/z/2018-12-31.xlsm")
            + generation_sheet("/z/Daily Report.xlsm") + generation_sheet("/z/2019-01-01 (1).xlsm")
            + generation_sheet("/z/2019-02-01.xlsm", n_rows=35)
            + [cell("/z/2019-03-01.xlsm", FC, 0, 0, "x")]
            + generation_sheet("/z/2019-04-01.XLSM"))
    table, rejects = run_generation(spark, rows)
    assert {r.path for r in table.select("path").distinct().collect()} == {"/z/2019-01-01.xlsm",
                                                                          "/z/2019-01-01 (1).xlsm"}
    assert collect_set(rejects, "path", "reason") == [("/z/2019-02-01.xlsm", "too_few_rows"),
                                                      ("/z/2019-03-01.xlsm", "no_generation_sheet"),
                                                      ("/z/Daily Report.xlsm", "bad_name_date")]
    report = generation.plant_generation_report(cells_df(spark, rows), sheets_df(spark, extents(rows)))
    assert report.select("path").distinct().count() == 5


def test_generation_date_is_cell_a2_not_name(spark):
    rows = generation_sheet("/z/2019-01-01.xlsm", date=dt.datetime(2018, 12, 31)) + \
        generation_sheet("/z/2019-01-02.xlsm", date=None) + [cell("/z/2019-01-02.xlsm", YG, 1, 0, "02.01.2019")]
    table, _ = run_generation(spark, rows)
    got = dict(collect_set(table.select("path", "date").distinct(), "path", "date"))
    assert got == {"/z/2019-01-01.xlsm": dt.date(2018, 12, 31), "/z/2019-01-02.xlsm": None}
    cells = cells_df(spark, rows)
    mis = generation.misdated_reports(cells, sheets_df(spark, extents(rows))).collect()
    assert [(r.path, r.days_off) for r in mis] == [("/z/2019-01-01.xlsm", -1)]


def test_archive_rejects_earliest_stage_per_job(spark):
    rows = (forecast("/z/Daily Report.xlsm", label=None) + generation_sheet("/z/Daily Report.xlsm")
            + forecast("/z/2019-05-01.xlsm", date="bad") + generation_sheet("/z/2019-05-01.xlsm", n_rows=30))
    cells, sheets = cells_df(spark, rows), sheets_df(spark, extents(rows))
    got = collect_set(archive_rejects(cells, sheets), "job", "path", "stage", "reason")
    assert got == [("area_demand_supply", "/z/2019-05-01.xlsm", "date", "bad_report_date"),
                   ("area_demand_supply", "/z/Daily Report.xlsm", "layout", "no_area_anchor"),
                   ("plant_generation", "/z/2019-05-01.xlsm", "layout", "too_few_rows"),
                   ("plant_generation", "/z/Daily Report.xlsm", "name", "bad_name_date")]


def test_layout_validation(spark):
    rows = (forecast("/z/a.xlsm", width=11, date="bad") + generation_sheet("/z/a.xlsm", date=None)
            + generation_sheet("/z/b.xlsm", n_rows=30))
    cells, sheets = cells_df(spark, rows), sheets_df(spark, extents(rows))
    got = collect_set(report_layout_validation(cells, sheets), "path", "check")
    assert got == [("/z/a.xlsm", "forecast_width"), ("/z/a.xlsm", "generation_date"),
                   ("/z/a.xlsm", "yesterday_date"), ("/z/b.xlsm", "forecast_sheet"),
                   ("/z/b.xlsm", "generation_rows")]
