"""Real files written to a fresh folder and read back through the sources and
sinks; properties that must hold whatever the input."""

import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidygrid.plans import area, generation, naming, registry
from tidygrid.plans import area, generation, registry
from tidygrid.plans.workbooks import decoded_tables, readable_reports, report_folder_to_tables
from tidygrid.schemas import AREA, GENERATION, REGISTRY_OUT
from tidygrid.sources import tables
from tidygrid.sources.csv import read_csv, write_csv
from tidygrid.sources.files import list_folders, scan_report_files
from tidygrid.sources.registry import read_plant_registry
from tidygrid.sources.workbooks import read_workbook_cells

from helpers import collect_set
from test_links_workbooks import FORECAST_XML, xlsx


def test_scan_and_decode_real_files(spark, scratch):
    folder = f"{scratch}/daily"
    os.makedirs(f"{folder}/nested")
    book = xlsx({"Forecast": FORECAST_XML}, shared=["Title", ""])
    for name, data in [("2021-03-05.xlsm", book), ("Daily Report 05-03-2021 (1).xlsm", book),
                       ("2021-03-06.XLSM", book), ("notes.txt", b"x"), ("partial.xlsm", b""),
                       ("truncated.xlsm", book[: len(book) // 3]),
                       (".DS_Store", b"x"), ("_index.csv", b"x"), ("nested/2021-03-07.xlsm", book)]:
        with open(f"{folder}/{name}", "wb") as fh:
            fh.write(data)
    listed = {r.file_name: r.length for r in list_folders(spark, [folder, f"{folder}/nested"]).collect()}
    # Every entry is listed, hidden and empty ones too; subfolders only if they are named.
    assert listed == {"2021-03-05.xlsm": len(book), "Daily Report 05-03-2021 (1).xlsm": len(book), "2021-03-06.XLSM": len(book),
                      "notes.txt": 1, "partial.xlsm": 0, "truncated.xlsm": len(book) // 3, ".DS_Store": 1, "_index.csv": 1,
                      "2021-03-07.xlsm": len(book)}
    files = scan_report_files(spark, [folder])
    cells, sheets, rejects = read_workbook_cells(files)
    by_file = collect_set(cells.groupBy(F.substring_index("path", "/", -1).alias("f")).count(), "f", "count")
    assert by_file == [("2021-03-05.xlsm", 8), ("Daily Report 05-03-2021 (1).xlsm", 8)]
    assert collect_set(rejects.select(F.substring_index("path", "/", -1), "reason")) == [("partial.xlsm", "corrupt"), ("truncated.xlsm", "corrupt")]
    assert collect_set(readable_reports(files).select(F.substring_index("path", "/", -1), "length", "cells", "reason")) == [
        ("2021-03-05.xlsm", len(book), 8, None), ("Daily Report 05-03-2021 (1).xlsm", len(book), 8, None),
        ("partial.xlsm", 0, 0, "corrupt"), ("truncated.xlsm", len(book) // 3, 0, "corrupt")]


def test_folder_to_tables(spark, scratch, data_root):
    """Real files of the stored workbooks give the tables of the decoded cells; files with other names are never opened."""
    folder, out = f"{scratch}/reports", f"{scratch}/tables"
    os.makedirs(folder)
    stored = tables.workbook_files(spark, f"{data_root}/sf0.01").filter("path like '%zone00a/%'").collect()
    for r in stored:
        with open(f"{folder}/{r.file_name}", "wb") as fh:
            fh.write(r.content)
    # Whole reports under names that no job considers would add rows if they were opened.
    others = {f"{folder}/{name}" for name in ("2021-01-01.xlsx", "2021-01-01.XLSM", "2021-01-01.xlsm.part")}
    for path in others:
        with open(path, "wb") as fh:
            fh.write(max(stored, key=lambda r: r.length).content)
    for _ in range(2):  # the second run replaces the first one's output
        counts = report_folder_to_tables(spark, [folder], out).collect()
    cells, sheets, bad = decoded_tables(spark.createDataFrame(stored).withColumn("path", F.concat(F.lit(f"{folder}/"), "file_name")))
    assert {r.path for r in counts} == {f"{folder}/{r.file_name}" for r in stored} | others
    assert all(r.area_rows == r.generation_rows == r.registry_rows == 0 for r in counts if r.path in others)
    for column, name, schema, rows in (("area_rows", "area_demand_supply", AREA, area.area_demand_supply(cells, sheets)[0]),
                                       ("generation_rows", "plant_generation", GENERATION, generation.plant_generation(cells, sheets)[0]),
                                       ("registry_rows", "plant_registry", REGISTRY_OUT, registry.plant_registry(cells, sheets))):
        written = collect_set(read_csv(spark, f"{out}/{name}", schema))
        assert written == collect_set(rows.select(*schema.fieldNames())) and written
        assert sum(r[column] for r in counts) == len(written)
    rejects = spark.read.option("header", True).csv(f"{out}/rejects")
    assert {r.path for r in bad.collect()} == {r.path for r in rejects.filter("stage = 'decode'").collect()}


def test_csv_round_trip_keeps_spaces(spark, scratch):
    rows = [("/z/a.xlsm", " North ", 1.5, None, dt.date(2021, 1, 1)),
            ("/z/a.xlsm", 'Say "hi", ok', None, 2.0, None), ("/z/b.xlsm", "two\nlines\r\nor three", 1.0, 1.0, None),
            ("/z/b.xlsm", "", 1.0, 2.0, None), ("/z/b.xlsm", None, 1.0, 3.0, None)]
    df = spark.createDataFrame(rows, AREA)
    out = f"{scratch}/area"
    write_csv(df, out)
    write_csv(df.limit(1), out, single_file=True)   # replaces the earlier output
    back = read_csv(spark, out, AREA)
    assert collect_set(back) == collect_set(df.limit(1))
    write_csv(df, out)
    assert collect_set(read_csv(spark, out, AREA)) == collect_set(df)


def test_read_registry_file(spark, scratch):
    # A made-up registry file with the published file's traits (CRLF ends,
    # quoted commas, blanks, trailing and doubled spaces).
    text = ("power_station,area,fuel_type,installed_capacity,present_capacity,producer\r\n"
            "Alpha Unit ,North,\"Gas, HSD\",100,90,IPP\r\n"
            "Beta  PP,,,,,\r\n")
    path = f"{scratch}/registry.csv"
    with open(path, "w", newline="") as fh:
        fh.write(text)
    got = collect_set(read_plant_registry(spark, path))
    assert got == [("Alpha Unit ", "North", "Gas, HSD", 100, 90, "IPP"), ("Beta  PP", None, None, None, None, None)]


def test_results_do_not_depend_on_partitioning(spark, data_root):
    d = f"{data_root}/sf0.001"
    cells, sheets = tables.cells(spark, d), tables.sheets(spark, d)
    shuffled = cells.repartition(13, "row").sortWithinPartitions(F.rand(7))
    for job in (lambda c: area.area_demand_supply(c, sheets)[0],
                lambda c: generation.plant_generation(c, sheets)[0],
                lambda c: registry.plant_registry(c, sheets)):
        assert collect_set(job(cells)) == collect_set(job(shuffled))


NAME_PARTS = st.sampled_from(["Daily Report ", "daily_report_", "DAILY  REPORT_", "", "copy "])
DAY = st.integers(min_value=1, max_value=31)
MONTH = st.integers(min_value=1, max_value=13)
YEAR = st.sampled_from(["2021", "21", "2020", "69"])
SEP = st.sampled_from(["-", ".", "_"])


@st.composite
def messy_name(draw):
    return (f"{draw(NAME_PARTS)}{draw(DAY):02d}{draw(SEP)}{draw(MONTH)}{draw(SEP)}{draw(YEAR)}"
            f"{draw(st.sampled_from(['.xlsm', '.xls', ' (1).xlsm', '.XLSM']))}")


@settings(max_examples=4, deadline=None)
@given(st.lists(messy_name(), min_size=3, max_size=30, unique=True))
def test_no_two_renames_share_a_target(spark, names):
    rows = [(f"/z/{n}", n, 1, dt.datetime(2021, 1, 1)) for n in names]
    files = spark.createDataFrame(rows, "path string, file_name string, length long, modified_at timestamp_ntz")
    overrides = spark.createDataFrame([], "entry_no int, file_name string, target_name string")
    plan = naming.rename_plan(files, overrides)
    renamed = [r.target_name for r in plan.filter("action in ('rename', 'override')").collect()]
    assert len(renamed) == len(set(renamed))
    assert not set(renamed) & set(names)
    assert plan.count() == len(names)


def test_export_reads_back_unchanged(spark, data_root, scratch):
    from tidygrid.plans import quality
    from tidygrid.schemas import GENERATION, REGISTRY_OUT
    d = f"{data_root}/sf0.001"
    cells, sheets = tables.cells(spark, d), tables.sheets(spark, d)
    counts = dict(collect_set(quality.export_tidy_tables(spark, cells, sheets, f"{scratch}/out"), "table", "rows"))
    assert counts == {"area_demand_supply": area.area_demand_supply(cells, sheets)[0].count(),
                      "plant_generation": generation.plant_generation(cells, sheets)[0].count(),
                      "plant_registry": registry.plant_registry(cells, sheets).count()}
    back = read_csv(spark, f"{scratch}/out/plant_registry", REGISTRY_OUT)
    assert collect_set(back) == collect_set(registry.plant_registry(cells, sheets))
    gen_back = read_csv(spark, f"{scratch}/out/plant_generation", GENERATION)
    assert collect_set(gen_back) == collect_set(generation.plant_generation(cells, sheets)[0])
