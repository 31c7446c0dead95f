"""The published plant registry: a CSV with quoted commas, blanks as null,
names kept untrimmed and capacities as whole numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidygrid.schemas import REGISTRY

REGISTRY_HEADER = ("power_station", "area", "fuel_type", "installed_capacity",
                   "present_capacity", "producer")

_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def parse_registry_lines(lines: DataFrame) -> DataFrame:
    """Typed registry from a table of CSV lines (line_no, line).

    Line 1 is the header. Each data line is parsed on its own by the JVM CSV
    parser (``from_csv``), so the load is distributed like any scan; carriage
    returns at line ends are removed first.
    """
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in REGISTRY.fields)
    body = lines.filter(F.col("line_no") > 1).select(
        F.from_csv(F.regexp_replace("line", r"[\r\n]+$", ""), ddl, _CSV_OPTIONS).alias("r"))
    return body.select(*[F.col(f"r.{c}").alias(c) for c in REGISTRY_HEADER])


def read_plant_registry(spark: SparkSession, path: str) -> DataFrame:
    """Typed load of a registry CSV file or folder."""
    return (spark.read.schema(REGISTRY).options(**_CSV_OPTIONS)
            .option("header", "true").csv(path))
