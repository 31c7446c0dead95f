"""Set operations over per-report results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_reports(*frames: DataFrame) -> DataFrame:
    """Append results by column name, keeping duplicates and filling columns
    missing from a frame with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
