"""Row filters the extraction jobs share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidygrid.functions.names import contains_ci


def drop_blank_rows(df: DataFrame, cols: Sequence[str], how: str = "all") -> DataFrame:
    """Drop rows whose ``cols`` are all null (``how="all"``) or any null."""
    return df.na.drop(how=how, subset=list(cols))


def drop_subtotal_rows(df: DataFrame, col: str, token: str = "total") -> DataFrame:
    """Drop rows whose ``col`` contains ``token`` in any case, even inside a
    real name; rows with a null ``col`` are kept."""
    c = F.col(col)
    return df.filter(c.isNull() | ~contains_ci(c, token))
