"""Building-block operators, and the shape of every job's physical plan."""

import datetime as dt

import pytest

from tidygrid.operators import filters, grid, joins, sets
from tidygrid.plans import analytics, area, downloads, generation, naming, quality, registry
from tidygrid.sources import tables
from tidygrid.sources.workbooks import decode_workbooks

from helpers import cell, cells_df, collect_set, extents, sheets_df

FC = "Forecast"


def _sheet(spark):
    rows = [cell("/z/a.xlsm", FC, 3, 2, "x (Yesterday)"), cell("/z/a.xlsm", FC, 3, 3, dt.datetime(2021, 1, 2)),
            cell("/z/a.xlsm", FC, 5, 9, "AREA WISE DEMAND"), cell("/z/a.xlsm", FC, 8, 9, "North"),
            cell("/z/a.xlsm", FC, 8, 10, 5.0), cell("/z/a.xlsm", FC, 9, 12, 1.0),
            cell("/z/a.xlsm", FC, 20, 9, "area wise demand again"),
            cell("/z/b.xlsm", FC, 0, 0, "no labels")]
    return rows, cells_df(spark, rows), sheets_df(spark, extents(rows))


def test_grid_operators(spark):
    rows, cells, sheets = _sheet(spark)
    anchors = grid.find_anchor_row(cells, FC, "area wise demand", name="a")
    assert collect_set(anchors) == [("/z/a.xlsm", 5)]
    both = grid.find_label_rows(cells, FC, {"a": ("Area Wise Demand", True), "y": ("(Yesterday)", False)})
    assert collect_set(both) == [("/z/a.xlsm", 5, 3)]
    block = grid.slice_block(cells, anchors, FC, anchor_col="a", offset=3, height=9,
                             columns=[("area", "text", 9), ("demand", "num", 10), ("loadshed", "num", 12)])
    assert collect_set(block, "row", "block_offset", "area", "demand", "loadshed") == [
        (8, 0, "North", 5.0, None), (9, 1, None, None, 1.0)]
    y = both.select("path", "y")
    assert collect_set(grid.lookup_on_rows(cells, y, FC, "y", 3), "path", "ts") == [
        ("/z/a.xlsm", dt.datetime(2021, 1, 2))]
    assert collect_set(grid.lookup_cell(cells, FC, 8, 9), "path", "text") == [("/z/a.xlsm", "North")]
    assert collect_set(grid.column_records(sheets, FC, first_col=11), "col") == [(11,), (12,)]


def test_transpose_measures(spark):
    rows = [cell("/z/g.xlsm", "YesterdayGen", 2, 1, "P1"), cell("/z/g.xlsm", "YesterdayGen", 30, 1, 7.0),
            cell("/z/g.xlsm", "YesterdayGen", 31, 2, 8.0)]
    t = grid.transpose_measures(cells_df(spark, rows), "YesterdayGen", key_row=2,
                                measure_rows=[("e", 30), ("c", 31)])
    assert collect_set(t, "col", "key", "e", "c") == [(1, "P1", 7.0, None), (2, None, None, 8.0)]


def test_filters_joins_sets(spark):
    df = spark.createDataFrame([("a", None, None), (None, None, None), ("Grand TOTAL", 1.0, 2.0)],
                               "name string, x double, y double")
    assert filters.drop_blank_rows(df, ["name", "x", "y"]).count() == 2
    assert [r.name for r in filters.drop_subtotal_rows(df, "name").collect()] == ["a", None]
    rows = spark.createDataFrame([("/a", 1), ("/b", 2), ("/c", 3)], "path string, v int")
    dates = spark.createDataFrame([("/a", dt.date(2021, 1, 1)), ("/b", None)], "path string, date date")
    labels = spark.createDataFrame([("/a",), ("/b",)], "path string")
    dated, bad = joins.attach_report_date(rows, dates, labels)
    assert collect_set(dated, "path", "date") == [("/a", dt.date(2021, 1, 1)), ("/c", None)]
    assert collect_set(bad) == [("/b",)]
    links = spark.createDataFrame([(1, 2, 0, "u1", "a.xlsm"), (1, 1, 5, "u2", "a.xlsm"), (1, 1, 6, "u3", "h.xlsm")],
                                  "seed_id long, page_no int, pos int, url string, file_name string")
    held = spark.createDataFrame([(1, "h.xlsm")], "seed_id long, file_name string")
    fresh = joins.new_downloads(links, held, scope=["seed_id"], order=["page_no", "pos"])
    assert collect_set(fresh, "file_name", "page_no", "pos", "url") == [("a.xlsm", 1, 5, "u2")]
    u = sets.union_reports(rows.select("path"), dates.select("path", "date"))
    assert u.columns == ["path", "date"] and u.count() == 5


def _jobs():
    mods = [area, generation, registry, naming, downloads, quality, analytics]
    out = []
    for m in mods:
        out += [(f"{m.__name__}.{k}", getattr(m, k)) for k in dir(m) if k.endswith("_job")
                and k != "export_tidy_tables_job"]
    return out


@pytest.mark.parametrize("name,job", _jobs())
def test_plan_shape(spark, data_root, name, job):
    plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "MapInPandas" not in plan


def test_decode_is_the_only_python(spark, data_root):
    files = tables.workbook_files(spark, f"{data_root}/sf0.001")
    plan = decode_workbooks(files)._jdf.queryExecution().executedPlan().toString()
    assert "MapInPandas" in plan and "BatchEvalPython" not in plan


def test_cell_filters_reach_the_scan(spark, data_root):
    df = generation.plant_generation_report_job(spark, f"{data_root}/sf0.001")
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines()
             if "report_cells" in line and "FileScan" in line]
    assert scans and all("EqualTo(sheet,YesterdayGen)" in s and "In(row" in s for s in scans)
    assert all("ReadSchema" in s and "ts:timestamp_ntz" in s for s in scans)
