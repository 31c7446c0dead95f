"""Column expressions: dates from names and cells, name rules, URLs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidygrid.functions import dates, names, urls

D = dt.date


def _eval(spark, values, expr_fn, col_type="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {col_type}")
    return [r[0] for r in df.select(expr_fn(F.col("v"))).collect()]


@pytest.mark.parametrize("name,expected", [
    ("Daily Report 05-03-2021.xlsm", D(2021, 3, 5)),
    ("daily_report_05.3.21.xls", D(2021, 3, 5)),
    ("Daily Report 0503-2021.xlsm", D(2021, 3, 5)),
    ("Daily Report 05-032021.xlsm", D(2021, 3, 5)),
    ("Daily Report 05-03-68.xlsm", D(2068, 3, 5)),
    ("Daily Report 05-03-69.xlsm", D(1969, 3, 5)),
    ("Daily Report 29-02-2023.xlsm", D(2020, 2, 29)),
    ("Daily Report 2021-03-05.xlsm", D(2005, 3, 21)),
    ("Daily Report 5-3-2021.xlsm", None),
    ("Daily Report 31-04-2021.xlsm", None),
    ("Daily Report 00-01-0000.xlsm", None),
])
def test_dmy_name_date(spark, name, expected):
    assert _eval(spark, [name], dates.dmy_name_date) == [expected]


@pytest.mark.parametrize("name,expected", [
    ("2020-02-27.xlsm", D(2020, 2, 27)),
    ("x_2020.03.01.txt", D(2020, 3, 1)),
    ("2020_03_03.xlsm", D(2020, 3, 3)),
    ("2020-02-30.xlsm", None),
    ("notes.txt", None),
    ("a 2020-13-01 b 2020-01-01", None),   # only the leftmost group counts
    ("0000-01-01.xlsm", None),
])
def test_ymd_name_date(spark, name, expected):
    assert _eval(spark, [name], dates.ymd_name_date) == [expected]


@pytest.mark.parametrize("name,expected", [
    ("2019-01-01.xlsm", D(2019, 1, 1)),
    ("2019-1-1", D(2019, 1, 1)),
    ("2019-1-1.xlsm", None),          # the 10-character head is '2019-1-1.x'
    ("Daily Report.xlsm", None),
    ("2019-02-29.xlsm", None),
])
def test_name_prefix_date(spark, name, expected):
    assert _eval(spark, [name], dates.name_prefix_date) == [expected]


def test_cell_date_formats(spark):
    rows = [("2020-06-15", None), ("05/03/2021", None), ("13/03/2021", None), ("5-Jun-2020", None),
            ("see note", None), (None, None), ("2020-05-29 00:00:00", dt.datetime(2020, 5, 29)),
            ("5.3.2021", None), ("0000-01-01", None), ("2020-06-14 00:00:00", None)]
    df = spark.createDataFrame(rows, "text string, ts timestamp_ntz")
    got = [r[0] for r in df.select(dates.cell_date("text", "ts")).collect()]
    assert got == [D(2020, 6, 15), D(2021, 5, 3), D(2021, 3, 13), D(2020, 6, 5), None, None,
                   D(2020, 5, 29), D(2021, 5, 3), None, D(2020, 6, 14)]


def test_canonical_and_duplicate(spark):
    vals = ["2021-03-05.xlsm", "2021-13-45.xlsm", "2021-03-05.XLSM", "2021-3-05.xlsm",
            "Daily Report 05-03-2021 (1).xlsm", "2021-03-05(2).xlsm", "x (1)", ".DS_Store", "a (12).b.c"]
    assert _eval(spark, vals, names.is_canonical_name) == [True, True, True, False, False, False,
                                                          False, False, False]
    assert _eval(spark, vals, names.is_duplicate_copy) == [False, False, False, False, True, True,
                                                          True, False, False]


def test_extension_and_original(spark):
    vals = ["a.xlsm", ".DS_Store", "x.", "a..b", "noext", "r (1).xlsm", "r(2).xlsm"]
    assert _eval(spark, vals, names.extension_of) == [".xlsm", "", ".", ".b", "", ".xlsm", ".xlsm"]
    assert _eval(spark, vals[5:], names.original_of_copy) == ["r.xlsm", "r.xlsm"]


def test_normalize_report_label(spark):
    vals = ["DAILY  REPORT_11-06-2020.XLSM", "daily_report_03.7.20.xlsm", "Daily Report - 05.xlsm",
            "Daily Report 1.xlsm", "monthly summary.xlsm"]
    assert _eval(spark, vals, names.normalize_report_label) == [
        "Daily_Report_11-06-2020.XLSM", "Daily_Report_03.7.20.xlsm", "Daily_Report_05.xlsm",
        "Daily_Report_1.xlsm", "monthly summary.xlsm"]


def test_clean_area_label_and_match_key(spark):
    assert _eval(spark, ["North Area Total", "\tSouth area total ", "AREA TOTAL"], names.clean_area_label) == \
        ["North", "South", ""]
    assert _eval(spark, ["  Alpha   Power  Station ", "ALPHA POWER STATION"], names.match_key) == \
        ["alpha power station", "alpha power station"]


@pytest.mark.parametrize("href,expected", [
    ("/download/a.xlsm", "https://h.test/download/a.xlsm"),
    ("../download/a.xlsm", "https://h.test/download/a.xlsm"),
    ("x/y.xlsm", "https://h.test/dir/x/y.xlsm"),
    ("./x/../y.xlsm", "https://h.test/dir/y.xlsm"),
    ("?page=2&zone=a", "https://h.test/dir/list?page=2&zone=a"),
    ("#top", "https://h.test/dir/list?page=1#top"),
    ("", "https://h.test/dir/list?page=1"),
    ("//other.test/a/./b", "https://other.test/a/b"),
    ("https://x.test/a/../b?q#f", "https://x.test/b?q#f"),
    ("/a b/c%20d.xlsm", "https://h.test/a b/c%20d.xlsm"),
])
def test_resolve_url(spark, href, expected):
    df = spark.createDataFrame([(href, "https://h.test/dir/list?page=1")], "h string, b string")
    assert df.select(urls.resolve_url("h", "b")).first()[0] == expected


def test_url_file_name(spark):
    vals = ["https://h.test/download/a.xlsm?v=2#x", "https://h.test/download/a%20b.xlsm",
            "https://h.test", "https://h.test/d/Daily Report 1.xlsm"]
    assert _eval(spark, vals, urls.url_file_name) == ["a.xlsm", "a%20b.xlsm", "", "Daily Report 1.xlsm"]
