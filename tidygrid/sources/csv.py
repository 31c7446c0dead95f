"""CSV sinks for the tidy tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Written with a header and no index; white space inside names is data, so
# the writer must not trim it (Spark's CSV writer trims by default).
WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}
# Values may hold line breaks. A null is written as nothing and an empty string
# as two quotes; a null marker that no file holds keeps the two apart on reading.
READ_OPTIONS = {**WRITE_OPTIONS, "multiLine": "true", "nullValue": "\u0001", "emptyValue": ""}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as a CSV folder at ``path``, replacing earlier output.

    ``single_file`` coalesces to one part file; use it only for small results
    (it funnels the whole table through one task).
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a folder written by :func:`write_csv` with its schema."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
