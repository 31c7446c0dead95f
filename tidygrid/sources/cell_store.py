"""A store of report cells from which a few rows of one sheet can be read without the rest.

Cells are kept in one folder per sheet, each file sorted by row. A filter on
``sheet`` skips whole folders, one on ``row`` skips the files' row groups by
their statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidygrid.schemas import CELLS

#: Bytes of a row group: small enough that a few sheet rows are a small part of a file.
ROW_GROUP_BYTES = 1 << 20


def write_cell_store(cells: DataFrame, path: str) -> None:
    """Write ``cells`` to a fresh store at ``path``. Every task sorts and writes the cells it reads, so none move between tasks."""
    (cells.select(*CELLS.fieldNames()).sortWithinPartitions("sheet", "row", "path", "col")
     .write.partitionBy("sheet").option("parquet.block.size", ROW_GROUP_BYTES).parquet(path))


def read_cell_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored cells, in the form that every job takes."""
    return spark.read.schema(CELLS).parquet(path).withColumn("sheet", F.col("sheet").cast("string")).select(*CELLS.fieldNames())
