"""Small hand-built archive tables for tests."""

import datetime as dt

from tidygrid.schemas import CELLS, SHEETS


def cell(path, sheet, row, col, value):
    """One cell row; numbers get their decimal text, dates their ISO text."""
    if isinstance(value, dt.datetime):
        return (path, sheet, row, col, value.strftime("%Y-%m-%d %H:%M:%S"), None, value)
    if isinstance(value, (int, float)):
        text = str(int(value)) if float(value).is_integer() else repr(float(value))
        return (path, sheet, row, col, text, float(value), None)
    return (path, sheet, row, col, value, None, None)


def cells_df(spark, rows):
    return spark.createDataFrame(rows, CELLS)


def sheets_df(spark, rows):
    return spark.createDataFrame(rows, SHEETS)


def extents(rows):
    """Sheet extents (path, sheet, n_rows, n_cols) computed from cell rows."""
    out = {}
    for p, s, r, c, *_ in rows:
        n_r, n_c = out.get((p, s), (0, 0))
        out[(p, s)] = (max(n_r, r + 1), max(n_c, c + 1))
    return [(p, s, nr, nc) for (p, s), (nr, nc) in out.items()]


def _order(row):
    return tuple((True, 0) if x is None else (False, x) for x in row)


def collect_set(df, *cols):
    """Rows (or the given columns) in a stable order that tolerates nulls."""
    return sorted((tuple(r[c] for c in cols) if cols else tuple(r) for r in df.collect()), key=_order)
