"""Grid operators over the long cell table.

A sheet is stored sparsely: one row per non-blank cell, addressed by 0-based
``row`` and ``col``. Report tables contain repeated identical cells, so every
value lookup aggregates (``max`` over identical copies is the value itself);
that folds de-duplication into the aggregation the operator needs anyway,
instead of a separate ``distinct`` shuffle.

Filters on ``sheet``, ``row`` and ``col`` are applied first, so they reach the
Parquet scan and only the cells a job needs leave it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sheet_cells(cells: DataFrame, sheet: str) -> DataFrame:
    return cells.filter(F.col("sheet") == sheet)


def sheet_extents(sheets: DataFrame, sheet: str) -> DataFrame:
    """One row per path holding ``sheet``: (path, n_rows, n_cols)."""
    return (sheets.filter(F.col("sheet") == sheet)
            .groupBy("path")
            .agg(F.max("n_rows").alias("n_rows"), F.max("n_cols").alias("n_cols")))


def find_anchor_row(cells: DataFrame, sheet: str, label: str, *,
                    any_case: bool = True, name: str = "anchor_row") -> DataFrame:
    """Topmost row of ``sheet`` in which a cell's text contains ``label``.

    Returns (path, <name>) for the reports that have one. The aggregation is
    a ``min``, so it is combined map-side and one report with many cells
    costs no more shuffle than any other.
    """
    text = F.col("text")
    hit = F.lower(text).contains(label.lower()) if any_case else text.contains(label)
    return (sheet_cells(cells, sheet).filter(hit)
            .groupBy("path").agg(F.min("row").alias(name)))


def find_label_rows(cells: DataFrame, sheet: str, labels: dict[str, tuple[str, bool]]) -> DataFrame:
    """Several anchors in one pass: for each output name, the topmost row of
    ``sheet`` with a cell containing its label (``(label, any_case)``).

    Returns (path, <names>) for reports where at least one label occurs.
    """
    text = F.col("text")
    hits = {name: (F.lower(text).contains(label.lower()) if any_case else text.contains(label))
            for name, (label, any_case) in labels.items()}
    any_hit = F.lit(False)
    for h in hits.values():
        any_hit = any_hit | h
    return (sheet_cells(cells, sheet).filter(any_hit)
            .groupBy("path")
            .agg(*[F.min(F.when(h, F.col("row"))).alias(name) for name, h in hits.items()]))


def lookup_cell(cells: DataFrame, sheet: str, row: int, col: int) -> DataFrame:
    """Value of one fixed cell per report: (path, text, num, ts)."""
    return (sheet_cells(cells, sheet)
            .filter((F.col("row") == row) & (F.col("col") == col))
            .groupBy("path")
            .agg(F.max("text").alias("text"), F.max("num").alias("num"), F.max("ts").alias("ts")))


def lookup_on_rows(cells: DataFrame, rows: DataFrame, sheet: str, row_col: str,
                   col: int) -> DataFrame:
    """Value in column ``col`` on a per-report row given by ``rows[row_col]``.

    ``rows`` holds (path, row_col); every one of its rows is kept, with null
    values where the cell is blank.
    """
    picked = (sheet_cells(cells, sheet).filter(F.col("col") == col)
              .select("path", F.col("row").alias(row_col), "text", "num", "ts"))
    return (rows.join(picked, ["path", row_col], "left")
            .groupBy("path", row_col)
            .agg(F.max("text").alias("text"), F.max("num").alias("num"), F.max("ts").alias("ts")))


def _value_of(kind: str, col: int) -> Column:
    return F.max(F.when(F.col("col") == col, F.col(kind)))


def pivot_columns(cells: DataFrame, keys: Sequence[str],
                  columns: Sequence[tuple[str, str, int]]) -> DataFrame:
    """Turn cells into records: one row per ``keys``, one output column per
    (name, kind, col), where kind is ``text``, ``num`` or ``ts``.

    Written as conditional aggregation with a fixed column list, which is the
    value-listed pivot without the extra job that discovers pivot values.
    """
    wanted = sorted({c for _, _, c in columns})
    return (cells.filter(F.col("col").isin(wanted))
            .groupBy(*keys)
            .agg(*[_value_of(kind, c).alias(name) for name, kind, c in columns]))


def slice_block(cells: DataFrame, anchors: DataFrame, sheet: str, *, anchor_col: str,
                offset: int, height: int, columns: Sequence[tuple[str, str, int]],
                carry: Sequence[str] = ()) -> DataFrame:
    """Rectangle of ``height`` rows starting ``offset`` rows below each anchor.

    Returns (path, row, block_offset, <carry>, <columns>) for block rows with
    at least one cell in the requested columns; ``carry`` are per-report
    columns of ``anchors`` handed through. The equi-join on ``path`` carries
    the row range as a post-join filter; the cell side is cut to the block's
    columns before the shuffle.
    """
    wanted = sorted({c for _, _, c in columns})
    picked = sheet_cells(cells, sheet).filter(F.col("col").isin(wanted))
    joined = (picked.join(anchors.select("path", anchor_col, *carry), "path")
              .filter(F.col("row").between(F.col(anchor_col) + offset,
                                           F.col(anchor_col) + offset + height - 1)))
    out = (joined.groupBy("path", "row", anchor_col, *carry)
           .agg(*[_value_of(kind, c).alias(name) for name, kind, c in columns]))
    return (out.withColumn("block_offset", (F.col("row") - F.col(anchor_col) - offset).cast("int"))
            .drop(anchor_col))


def column_records(sheets: DataFrame, sheet: str, *, first_col: int = 1,
                   min_rows: int = 0) -> DataFrame:
    """Every column index from ``first_col`` to the sheet's last column, one row
    each: (path, col). Blank columns have no cells but are still records, so
    they are generated from the sheet extent rather than found in the cells."""
    ext = sheet_extents(sheets, sheet).filter(F.col("n_rows") >= min_rows)
    return (ext.filter(F.col("n_cols") > first_col)
            .select("path", F.explode(F.sequence(F.lit(first_col), F.col("n_cols") - 1)).alias("col")))


def transpose_measures(cells: DataFrame, sheet: str, *, key_row: int,
                       measure_rows: Sequence[tuple[str, int]], first_col: int = 1) -> DataFrame:
    """Turn each sheet column into one record: the text on ``key_row`` and the
    numbers on ``measure_rows``. Returns (path, col, key, <measures>) for
    columns with at least one such cell."""
    rows = [key_row] + [r for _, r in measure_rows]
    picked = (sheet_cells(cells, sheet)
              .filter(F.col("row").isin(rows) & (F.col("col") >= first_col)))
    aggs = [F.max(F.when(F.col("row") == key_row, F.col("text"))).alias("key")]
    aggs += [F.max(F.when(F.col("row") == r, F.col("num"))).alias(name) for name, r in measure_rows]
    return picked.groupBy("path", "col").agg(*aggs)


def read_header_table(cells: DataFrame, sheets: DataFrame, sheet: str, *, first_row: int,
                      columns: Sequence[tuple[str, str, int]], min_cols: int) -> DataFrame:
    """Fixed-position table from ``first_row`` to the end of the sheet, for
    sheets at least ``min_cols`` wide: (path, row, <columns>)."""
    wide = sheet_extents(sheets, sheet).filter(F.col("n_cols") >= min_cols).select("path")
    body = sheet_cells(cells, sheet).filter(F.col("row") >= first_row)
    table = pivot_columns(body, ["path", "row"], columns)
    return table.join(wide, "path", "left_semi")
