"""Jobs that follow reports through the archive, on the stored tables and on small made-up ones."""

import datetime as dt
import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidygrid.plans import archive, downloads, generation, naming
from tidygrid.schemas import GENERATION
from tidygrid.sources import tables
from tidygrid.sources.cell_store import read_cell_store, write_cell_store

from helpers import cell, cells_df, collect_set, extents, sheets_df

FILES = "path string, file_name string, length long, modified_at timestamp_ntz"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_renaming_keeps_standard_reports_and_adds_messy_ones(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    files = tables.archive_files(spark, folder)
    got = archive.renamed_archive_generation_job(spark, folder).cache()
    plain = generation.plant_generation_job(spark, folder).join(files.filter(naming.is_canonical_name("file_name")).select("path"), "path", "left_semi")
    kept = got.filter(F.expr("endswith(path, '/' || file_name)")).select(*plain.columns)
    assert collect_set(kept.join(plain.select("path").distinct(), "path", "left_semi").select(*plain.columns)) == collect_set(plain)
    names = {r.path: r.file_name for r in got.select("path", "file_name").distinct().collect()}
    plan = {r.path: r for r in naming.rename_plan_job(spark, folder).collect()}
    assert any(not path.endswith(f"/{name}") for path, name in names.items())
    for path, name in names.items():
        assert name == (plan[path].target_name if plan[path].action in ("override", "rename") else plan[path].file_name)
        assert plan[path].action != "duplicate"


def test_broken_files_are_fetched_again(spark):
    # Made-up pages: the second lists a file of the first once more.
    base = "https://site.test/z1?page="
    links = lambda *names: "".join(f'<a href="/download/{n}">x</a>' for n in names)
    pages = spark.createDataFrame([(1, base + "1", links("a.xlsm", "b.xlsm", "ok.xlsm") + f'<a class="page-link" rel="next" href="{base}2">n</a>'),
                                   (2, base + "2", links("a.xlsm", "c.xlsm", "new.xlsm"))], "page_id long, url string, html string")
    seeds = spark.createDataFrame([(5, "z1", "daily", base + "1")], "seed_id long, archive string, listing string, url string")
    day = dt.datetime(2021, 1, 1)
    files = spark.createDataFrame([(f"/data/reports/{z}/daily/{n}", n, size, day) for z, n, size in (
        ("z1", "a.xlsm", 0), ("z1", "b.xlsm", 9), ("z1", "ok.xlsm", 9), ("z2", "c.xlsm", 0))], FILES)
    bad = spark.createDataFrame([("/data/reports/z1/daily/a.xlsm", "corrupt"), ("/data/reports/z1/daily/b.xlsm", "corrupt")], "path string, reason string")
    got = archive.broken_file_refetch(pages, seeds, files, bad)
    assert collect_set(got, "seed_id", "page_no", "pos", "file_name", "reason") == [(5, 1, 0, "a.xlsm", "empty"), (5, 1, 1, "b.xlsm", "corrupt")]
    manifest = downloads.daily_download_manifest(pages, seeds, files)
    assert collect_set(manifest, "file_name") == [("c.xlsm",), ("new.xlsm",)]
    none = spark.createDataFrame([], GENERATION)
    overrides = spark.createDataFrame([(1, "a.xlsm", "2021-02-03.xlsm"), (1, "new.xlsm", "2021-02-04.xlsm")], "entry_no int, file_name string, target_name string")
    rows = spark.createDataFrame([("/data/reports/z1/daily/ok.xlsm",)] * 3, "path string")
    overrides = overrides.unionByName(spark.createDataFrame([(2, "ok.xlsm", "2021-02-05.xlsm")], overrides.schema))
    assert collect_set(archive.archive_day_status(pages, seeds, files, overrides, rows, none)) == [
        ("z1", dt.date(2021, 2, 3), True, False, 0, 0), ("z1", dt.date(2021, 2, 4), True, False, 0, 0), ("z1", dt.date(2021, 2, 5), True, True, 3, 0)]


def test_few_rows_of_a_sheet_are_read_without_the_rest(spark, data_root, scratch):
    cells = tables.cells(spark, f"{data_root}/sf0.01")
    write_cell_store(cells, f"{scratch}/cells")
    stored = read_cell_store(spark, f"{scratch}/cells")
    assert stored.exceptAll(cells).count() == 0 and stored.count() == cells.count()
    some = stored.filter("sheet = 'YesterdayGen' and row between 30 and 35")
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sheet" in plan and "GreaterThanOrEqual(row,30)" in plan
    # By the statistics of their row groups, most files of the sheet hold no such row.
    spans = []
    for path in glob.glob(f"{scratch}/cells/sheet=YesterdayGen/*.parquet"):
        meta = pq.ParquetFile(path).metadata
        at = meta.schema.names.index("row")
        spans += [(g.column(at).statistics.min, g.column(at).statistics.max) for g in map(meta.row_group, range(meta.num_row_groups))]
    assert len(spans) > 3 and sum(lo <= 35 and hi >= 30 for lo, hi in spans) <= len(spans) / 2


def test_stored_cells_stay_with_the_task_that_read_them(spark, scratch):
    cells = cells_df(spark, [cell(f"/z/{name}.xlsm", "Forecast", row, 0, "x") for name in "ab" for row in range(50)])
    write_cell_store(cells.repartitionByRange(2, "path"), f"{scratch}/cells")
    files = [pq.read_table(path, partitioning=None).to_pydict() for path in glob.glob(f"{scratch}/cells/sheet=Forecast/*.parquet")]
    assert sorted(sum((f["row"] for f in files), [])) == sorted([*range(50)] * 2)
    assert all(len(set(f["path"])) == 1 and f["row"] == sorted(f["row"]) for f in files)


def test_registry_grows_by_new_reports_alone(spark, scratch):
    def report(name, *plants):
        path = f"/z/{name}.xlsm"
        return [cell(path, "Forecast", 0, 5, "x"), *[cell(path, "Forecast", 6 + i, 0, p) for i, p in enumerate(plants)]]

    reports = {"2021-01-05": (1, "A", "B"), "2021-01-03": (2, "B", "C"), "2021-01-09": (2, "A", "D"), "2021-01-01": (4, "D", "C"), "2021-01-02": (4, "A", "D")}
    cells = [c for name, (_, *plants) in reports.items() for c in report(name, *plants)]
    files = [(f"/z/{name}.xlsm", f"{name}.xlsm", 1, dt.datetime(2021, 2, day, 5)) for name, (day, *_) in reports.items()]

    def run(state, until, since=0):
        chosen = {f[0] for f in files if since < f[3].day <= until}
        some = [c for c in cells if c[0] in chosen]
        # Reports of earlier days are listed but no longer readable: the stored registry has to do.
        return collect_set(archive.update_registry(cells_df(spark, some), sheets_df(spark, extents(some)),
                                                   spark.createDataFrame([f for f in files if f[3].day <= until], FILES), f"{scratch}/{state}"))

    whole = run("whole", 9)
    steps = run("steps", 1) + run("steps", 3, 1) + run("steps", 9, 3)
    assert sorted(steps, key=str) == sorted(whole, key=str)
    assert [r[:4] for r in whole if r[1] == "D"] == [(dt.date(2021, 2, 2), "D", "new", "2021-01-09.xlsm"), (dt.date(2021, 2, 4), "D", "replaced", "2021-01-01.xlsm")]
    assert run("whole", 9) == []
