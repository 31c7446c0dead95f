"""Streaming jobs: many small batches, any arrival order, and restarts from
the checkpoint give the batch result."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tidygrid.plans import area, generation, registry
from tidygrid.sources import tables
from tidygrid.streaming import incremental

from helpers import collect_set


def _split_cells(spark, src, dst, parts, order_col):
    """Write the cell table of ``src`` as ``parts`` Parquet files, each a
    slice of reports, into a fresh table folder ``dst``."""
    os.makedirs(dst, exist_ok=True)
    for t in (tables.SHEETS, tables.ARCHIVE):
        shutil.copy(f"{src}/{t}.parquet", f"{dst}/{t}.parquet")
    cells = tables.cells(spark, src).withColumn("_part", F.abs(F.hash(order_col)) % parts)
    out = []
    for i in range(parts):
        part_dir = f"{dst}/parts/{i}"
        cells.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(part_dir)
        out.append(part_dir)
    return out


def _arrive(part_dir, dst, n):
    f = [x for x in os.listdir(part_dir) if x.endswith(".parquet")][0]
    shutil.copy(f"{part_dir}/{f}", f"{dst}/{tables.CELLS}.parquet.{n}")


def test_stream_batches_and_restart_equal_batch(spark, data_root, scratch):
    src = f"{data_root}/sf0.001"
    dst = f"{scratch}/tables"
    parts = _split_cells(spark, src, dst, 4, "path")
    cells_all = tables.cells(spark, src)
    sheets = tables.sheets(spark, src)
    state = f"{scratch}/state"

    # The stream watches files named like the table; they arrive in two runs.
    def stream_cells():
        schema = cells_all.schema
        return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
                .option("pathGlobFilter", f"{tables.CELLS}.parquet.*").parquet(dst))

    for n in (0, 1):
        _arrive(parts[n], dst, n)
    read = incremental.maintain(stream_cells(), sheets, lambda c, s: area.area_demand_supply(c, s)[0],
                                           f"{state}/area")
    first = read().count()
    for n in (2, 3):
        _arrive(parts[n], dst, n)
    read = incremental.maintain(stream_cells(), sheets, lambda c, s: area.area_demand_supply(c, s)[0],
                                           f"{state}/area")
    expected = area.area_demand_supply(cells_all, sheets)[0]
    cols = ["path", "area", "demand", "supply", "date"]
    assert collect_set(read().select(*cols)) == collect_set(expected.select(*cols))
    assert first <= expected.count()


def test_registry_state_in_any_order_and_after_a_restart(spark, data_root, scratch):
    """Cells of one report arrive in different batches, early file names last."""
    src, dst = f"{data_root}/sf0.001", f"{scratch}/tables"
    parts = _split_cells(spark, src, dst, 3, "row")
    cells, sheets = tables.cells(spark, src), tables.sheets(spark, src)

    def read_all():
        stream = (spark.readStream.schema(cells.schema).option("maxFilesPerTrigger", 1)
                  .option("pathGlobFilter", f"{tables.CELLS}.parquet.*").parquet(dst))
        return incremental.maintain_registry(stream, sheets, f"{scratch}/state")

    _arrive(parts[2], dst, 0)
    assert read_all()().count() > 0
    for n in (0, 1):
        _arrive(parts[n], dst, n + 1)
    want = collect_set(registry.plant_registry(cells, sheets))
    assert collect_set(read_all()()) == want
    # A restart without new files finds its state again.
    assert collect_set(read_all()()) == want


def test_stream_jobs_equal_batch_jobs(spark, data_root):
    d = f"{data_root}/sf0.001"
    cells, sheets = tables.cells(spark, d), tables.sheets(spark, d)
    pairs = [
        (incremental.stream_plant_generation(spark, d), generation.plant_generation(cells, sheets)[0]),
        (incremental.stream_registry_first_seen(spark, d), registry.plant_registry(cells, sheets)),
    ]
    for got, exp in pairs:
        assert collect_set(got.select(*exp.columns)) == collect_set(exp)
    arrivals = incremental.stream_daily_arrivals(spark, d)
    assert arrivals.agg(F.sum("files")).first()[0] == tables.archive_files(spark, d).count()


def test_folder_tables_late_dates_and_reports_without_values(spark, scratch):
    """A report whose unreadable date arrives last gives no rows, and one without relevant cells its blank columns."""
    cell = lambda path, sheet, row, col, text: (path, sheet, row, col, text, None, None)
    late, bare = "/data/reports/z/daily/2021-03-05.xlsm", "/data/reports/z/daily/2021-03-06.xlsm"
    first = [cell(late, "Forecast", 2, 2, "Actual (Yesterday)"), cell(late, "Forecast", 10, 9, "Area wise Demand"),
             cell(late, "Forecast", 13, 9, "North"), cell(late, "Forecast", 13, 10, "5")]
    second = [cell(late, "Forecast", 2, 3, "see note"), cell(bare, "YesterdayGen", 50, 3, "x")]
    schema = "path string, sheet string, row int, col int, text string, num double, ts timestamp_ntz"
    for rows in (first, second):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{tables.CELLS}.parquet")
    spark.createDataFrame([(late, "Forecast", 30, 13), (bare, "YesterdayGen", 51, 4)], "path string, sheet string, n_rows int, n_cols int") \
        .write.parquet(f"{scratch}/{tables.SHEETS}.parquet")
    cells, sheets = tables.cells(spark, scratch), tables.sheets(spark, scratch)
    expected = area.area_demand_supply(cells, sheets)[0]
    assert collect_set(incremental.stream_area_demand_supply(spark, scratch).select(*expected.columns)) == collect_set(expected)
    expected = generation.plant_generation(cells, sheets)[0]
    got = incremental.stream_plant_generation(spark, scratch)
    assert expected.count() > 0 and collect_set(got.select(*expected.columns)) == collect_set(expected)


@pytest.mark.parametrize("job", ["stream_registry_first_seen", "stream_plant_generation", "stream_daily_arrivals", "stream_area_demand_supply"])
def test_job_reads_small_files_in_one_batch(spark, data_root, scratch, job):
    for name in (tables.CELLS, tables.SHEETS, tables.ARCHIVE):
        tables.read_table(spark, f"{data_root}/sf0.001", name).repartition(12).write.parquet(f"{scratch}/{name}.parquet")
    assert getattr(incremental, job)(spark, scratch, f"{scratch}/state").count() > 0
    assert [f for f in os.listdir(f"{scratch}/state/checkpoint/commits") if f.isdigit()] == ["0"]


def test_small_files_share_a_batch(spark, data_root, scratch):
    src = f"{data_root}/sf0.001"
    cells, sheets = tables.cells(spark, src), tables.sheets(spark, src)
    cells.repartition(12).write.parquet(f"{scratch}/{tables.CELLS}.parquet")
    expected = collect_set(generation.plant_generation(cells, sheets)[0])
    # The state holds one folder per batch, beside the empty one it starts from.
    for state, size, batches in (("one", incremental.BATCH_BYTES, 1), ("each", 1, 12)):
        read = incremental.maintain(incremental.cell_stream(spark, scratch, size), sheets,
                                    lambda c, s: generation.plant_generation(c, s)[0], f"{scratch}/{state}")
        assert len([f for f in os.listdir(f"{scratch}/{state}/cells") if f.startswith("batch_id=")]) == batches + 1
        assert collect_set(read()) == expected
