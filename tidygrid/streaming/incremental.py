"""The extraction jobs over report cells that arrive as a stream.

Cells are read with Structured Streaming (``readStream`` over the Parquet
files of the cell table). Every micro-batch appends the cells that its job
reads to a staging table, under its batch id, so a batch replayed after a
failure overwrites its own output instead of adding a second copy. Reading the
result runs the batch job once over all staged cells. It therefore equals the
batch job over the whole input, whatever the arrival order or batch sizes, and
no cell is staged or read more than once.

Offsets and batch commits live in the streaming checkpoint, below the
cluster's checkpoint folder, so a restarted query resumes without losing or
doubling rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidygrid.functions.names import contains_ci, file_name_of, folder_of, has_extension
from tidygrid.operators.grid import sheet_extents
from tidygrid.plans import area, generation, registry
from tidygrid.session import scratch_path
from tidygrid.sources import tables

BATCH_COL = "batch_id"
#: Bytes of table files in one batch. Every batch costs a few jobs however little it holds, so small files share one.
BATCH_BYTES = 1 << 30


def cell_stream(spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The cell table of ``data_dir`` as a stream of appended Parquet files."""
    return table_stream(spark, data_dir, tables.CELLS, batch_bytes)


def table_stream(spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Table ``name`` of ``data_dir`` as a file stream, whether it is one file
    or a folder of part files. The files not read yet arrive in batches of
    about ``batch_bytes``, at least one file each."""
    schema = tables.read_table(spark, data_dir, name).schema
    # A pattern instead of the plain path, as a stream can't watch a single file.
    return (spark.readStream.schema(schema)
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]"))


def maintain(cells: DataFrame, sheets: DataFrame, compute: Callable[[DataFrame, DataFrame], DataFrame],
             state_dir: str, cell_filter: Column | None = None,
             also: Callable[[DataFrame, int], None] | None = None) -> Callable[[], DataFrame]:
    """Stage the cells of the stream ``cells`` and return a function that
    gives the result of ``compute(cells, sheets)`` over everything staged.

    ``cell_filter`` keeps the cells that the job reads; ``also`` gets each batch
    and its id after it is staged. The stream runs until all input available
    at start is processed (``availableNow``).
    """
    spark = cells.sparkSession
    staged_dir = f"{state_dir}/cells"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{staged_dir}/{BATCH_COL}={batch_id}")
        if also is not None:
            also(batch, batch_id)

    # An empty batch makes the staging table readable before any cell arrives.
    spark.createDataFrame([], cells.schema).write.mode("ignore").parquet(f"{staged_dir}/{BATCH_COL}=-1")
    relevant = cells.filter(cell_filter) if cell_filter is not None else cells
    query = (relevant.writeStream.foreachBatch(each_batch)
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return lambda: compute(spark.read.schema(cells.schema).parquet(staged_dir).select(*cells.columns), sheets)


def _forecast_cells():
    return F.col("sheet") == area.FORECAST


def _generation_cells():
    return (F.col("sheet") == generation.GENERATION_SHEET) & F.col("row").isin(
        [generation.DATE_ROW, generation.NAME_ROW] + [r for _, r in generation.MEASURE_ROWS])


def stream_area_demand_supply(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    state = state_dir or scratch_path(spark, "stream-area")
    read = maintain(cell_stream(spark, data_dir), tables.sheets(spark, data_dir),
                               lambda c, s: area.area_demand_supply(c, s)[0], state,
                               cell_filter=_forecast_cells())
    return read().select("path", "area", "demand", "supply", "date")


def stream_plant_generation(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    state = state_dir or scratch_path(spark, "stream-generation")
    read = maintain(cell_stream(spark, data_dir), tables.sheets(spark, data_dir),
                               lambda c, s: generation.plant_generation(c, s)[0], state,
                               cell_filter=_generation_cells())
    return read().select(*generation.OUTPUT_COLUMNS)


def maintain_registry(cells: DataFrame, sheets: DataFrame, state_dir: str) -> Callable[[], DataFrame]:
    """The first-seen registry over the stream ``cells``, as :func:`maintain`.

    The state holds the smallest file name per plant. Every batch merges its own
    into that of the batch before, so arrival order doesn't matter, nor whether
    a report's cells come in one batch: a plant's name is a single cell. The
    registry is then read from the few reports that some plant was first seen
    in, not from everything staged.
    """
    spark = cells.sparkSession
    schema = "power_station string, file_name string"
    firsts = f"{state_dir}/firsts"
    wide = sheet_extents(sheets, registry.FORECAST).filter(F.col("n_cols") >= registry.MIN_COLS).select("path")

    def state_of(batch_id: int) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{firsts}/{batch_id}")

    def merge(batch: DataFrame, batch_id: int) -> None:
        names = (batch.filter((F.col("row") >= registry.FIRST_ROW) & (F.col("col") == 0) & ~contains_ci("text", registry.SUBTOTAL)
                              & has_extension(file_name_of("path"), registry.REGISTRY_EXTENSIONS))
                 .join(wide, "path", "left_semi").select(F.col("text").alias("power_station"), file_name_of("path").alias("file_name")))
        (state_of(batch_id - 1).unionByName(names).groupBy("power_station").agg(F.min("file_name").alias("file_name"))
         .write.mode("overwrite").parquet(f"{firsts}/{batch_id}"))
        newest.append(batch_id)

    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{firsts}/-1")
    newest: list[int] = []

    def compute(staged: DataFrame, sheets: DataFrame) -> DataFrame:
        last = newest[-1] if newest else staged_batches(spark, state_dir)
        sources = state_of(last).select("file_name").distinct()
        chosen = [t.withColumn("file_name", file_name_of("path")).join(sources, "file_name", "left_semi").drop("file_name") for t in (staged, sheets)]
        return registry.plant_registry(*chosen)

    return maintain(cells, sheets, compute, state_dir, cell_filter=_forecast_cells(), also=merge)


def staged_batches(spark: SparkSession, state_dir: str) -> int:
    """The last batch that is staged below ``state_dir``, -1 if none is."""
    return spark.read.parquet(f"{state_dir}/cells").agg(F.coalesce(F.max(BATCH_COL), F.lit(-1))).first()[0]


def stream_registry_first_seen(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    state = state_dir or scratch_path(spark, "stream-registry")
    read = maintain_registry(cell_stream(spark, data_dir), tables.sheets(spark, data_dir), state)
    return read().select(*registry.REGISTRY_COLUMNS)


def stream_daily_arrivals(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Files and bytes per folder and download day, from the archive listing
    read as a stream. A running aggregation without a watermark, so a late
    row is counted like any other; each batch rewrites the full (small)
    aggregate, keyed by folder and day."""
    state = state_dir or scratch_path(spark, "stream-arrivals")
    stream = table_stream(spark, data_dir, tables.ARCHIVE)
    agg = (stream.groupBy(folder_of("path").alias("folder"), F.to_date("modified_at").alias("day"))
           .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")))
    result_dir = f"{state}/result"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_dir)

    q = (agg.writeStream.outputMode("complete").foreachBatch(each_batch)
         .option("checkpointLocation", f"{state}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(result_dir).select("folder", "day", "files", "bytes")


# Jobs over a folder of tables -------------------------------------------------

def stream_area_demand_supply_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_area_demand_supply(spark, data_dir)


def stream_plant_generation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_plant_generation(spark, data_dir)


def stream_registry_first_seen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_registry_first_seen(spark, data_dir)


def stream_daily_arrivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_daily_arrivals(spark, data_dir)
