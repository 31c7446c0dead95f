"""Decoding stored ``.xlsm``/``.xlsx`` workbook bytes into cell rows.

A workbook is a zip of XML parts (ECMA-376). Decoding is the one step that
runs Python on the executors: a ``mapInPandas`` job over the ``content``
column, each input row one file, so the work spreads over the cluster file
by file. For every file it emits one tagged output (cells of the wanted
sheets, the extent of every sheet, or a reject), so each file is opened and
parsed exactly once.

Rules: shared and inline strings give text; numbers give ``num`` and their
decimal text; numbers styled as dates give ``ts`` (serial days from
1899-12-30, or from 1904-01-01 in the 1904 date system) and no ``num``;
formula cells give their cached value; error cells, empty strings, formulas
without a cached value, and numbers or dates out of range are blank. A file
that is not a readable zip workbook, or fails anywhere while being parsed,
gives no cells and one reject: ``unsupported_format`` for legacy compound-file
bytes, else ``corrupt``. Sheets are streamed and cells handed on in chunks, so
a task holds neither a sheet nor a file's cells; cells that a file gave before
it failed are taken out again when the decode is split.
"""

from __future__ import annotations

import datetime as _dt
import io
import math
import posixpath
import re
import xml.etree.ElementTree as ET
import zipfile
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidygrid.sources.files import read_file

DEFAULT_SHEETS = ("Forecast", "YesterdayGen")
# Legacy binary workbooks start with the compound-file signature.
CFB_SIGNATURE = bytes.fromhex("D0CF11E0A1B11AE1")
# Rows of output per pandas frame handed back to Spark.
OUTPUT_CHUNK_ROWS = 50_000

DECODED = T.StructType([
    T.StructField("kind", T.StringType()),        # cell | sheet | reject
    T.StructField("path", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("col", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("num", T.DoubleType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("n_rows", T.IntegerType()),
    T.StructField("n_cols", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])

_NS_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_NS_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_NS_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | set(range(27, 37)) | set(range(45, 48)) | set(range(50, 59))
_QUOTED = re.compile(r'"[^"]*"|\\.|\[[^\]]*\]')
_DATE_CHARS = re.compile(r"[dmyhs]", re.IGNORECASE)


class WorkbookError(Exception):
    """A workbook that cannot be decoded."""


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _is_date_format(code: str) -> bool:
    stripped = _QUOTED.sub("", code)
    return bool(_DATE_CHARS.search(stripped)) and stripped.lower() != "general"


def _number_text(x: float) -> str:
    if x == int(x) and abs(x) < 1e16:
        return str(int(x))
    return repr(x)


def _text_of(el) -> str:
    """Text of a string item: its ``t`` parts (rich runs joined), phonetic
    runs left out."""
    parts = []
    for node in el:
        name = _local(node.tag)
        if name == "t":
            parts.append(node.text or "")
        elif name == "r":
            parts += [t.text or "" for t in node if _local(t.tag) == "t"]
    return "".join(parts)


class _Workbook:
    def __init__(self, content: bytes):
        try:
            self.zf = zipfile.ZipFile(io.BytesIO(content))
        except (zipfile.BadZipFile, OSError, ValueError) as e:
            raise WorkbookError(str(e)) from e
        names = set(self.zf.namelist())
        if "xl/workbook.xml" not in names:
            raise WorkbookError("no workbook part")
        self.names = names
        wb = ET.fromstring(self.zf.read("xl/workbook.xml"))
        self.date1904 = any(
            _local(e.tag) == "workbookPr" and e.get("date1904", "0") in ("1", "true")
            for e in wb.iter())
        rels = self._rels("xl/_rels/workbook.xml.rels")
        self.sheets = []
        for e in wb.iter():
            if _local(e.tag) == "sheet":
                rid = e.get(f"{_NS_REL}id")
                target = rels.get(rid)
                if target is None:
                    raise WorkbookError("sheet without part")
                self.sheets.append((e.get("name"), self._resolve("xl/", target)))
        self.shared = self._shared_strings()
        self.date_styles = self._date_styles()
        self._cols: dict[str, int] = {}

    def _resolve(self, base: str, target: str) -> str:
        if target.startswith("/"):
            return target.lstrip("/")
        return posixpath.normpath(posixpath.join(base, target))

    def _rels(self, part: str) -> dict[str, str]:
        if part not in self.names:
            return {}
        root = ET.fromstring(self.zf.read(part))
        return {r.get("Id"): r.get("Target") for r in root.iter(f"{_NS_PKG}Relationship")}

    def _shared_strings(self) -> list[str]:
        part = "xl/sharedStrings.xml"
        if part not in self.names:
            return []
        root = ET.fromstring(self.zf.read(part))
        return [_text_of(si) for si in root if _local(si.tag) == "si"]

    def _date_styles(self) -> set[int]:
        part = "xl/styles.xml"
        if part not in self.names:
            return set()
        root = ET.fromstring(self.zf.read(part))
        custom = {}
        xfs: list[int] = []
        for e in root:
            name = _local(e.tag)
            if name == "numFmts":
                for f in e:
                    custom[int(f.get("numFmtId", "0"))] = f.get("formatCode", "")
            elif name == "cellXfs":
                xfs = [int(x.get("numFmtId", "0")) for x in e if _local(x.tag) == "xf"]
        out = set()
        for i, fmt_id in enumerate(xfs):
            if fmt_id in custom:
                if _is_date_format(custom[fmt_id]):
                    out.add(i)
            elif fmt_id in _DATE_FORMAT_IDS:
                out.add(i)
        return out

    def _to_ts(self, serial: float) -> _dt.datetime:
        epoch = _dt.datetime(1904, 1, 1) if self.date1904 else _dt.datetime(1899, 12, 30)
        return epoch + _dt.timedelta(days=serial)

    def _row_elements(self, part: str):
        """The row elements of a sheet part, each forgotten once it is used."""
        if part not in self.names:
            raise WorkbookError("missing sheet part")
        with self.zf.open(part) as fh:
            table = None
            for event, el in ET.iterparse(fh, events=("start", "end")):
                if event == "start" and _local(el.tag) == "sheetData":
                    table = el
                elif event == "end" and _local(el.tag) == "row":
                    yield el
                    (el if table is None else table).clear()

    def cells(self, part: str):
        """Yield (row, col, text, num, ts) for each non-blank cell of a sheet part."""
        next_row = 0
        for el in self._row_elements(part):
            ns = el.tag[: el.tag.index("}") + 1] if el.tag.startswith("{") else ""
            c_tag, v_tag, is_tag = ns + "c", ns + "v", ns + "is"
            r_attr = el.get("r")
            row = int(r_attr) - 1 if r_attr else next_row
            next_row = row + 1
            next_col = 0
            for c in el:
                if c.tag != c_tag:
                    continue
                ref = c.get("r")
                col = self._col_of(ref) if ref else next_col
                next_col = col + 1
                value = self._cell_value(c, v_tag, is_tag)
                if value is not None:
                    yield (row, col) + value

    def _col_of(self, ref: str) -> int:
        letters = ref.rstrip("0123456789")
        col = self._cols.get(letters)
        if col is None:
            if not letters or not letters.isalpha() or not letters.isupper() or len(letters) == len(ref):
                raise WorkbookError("bad cell reference")
            col = self._cols[letters] = _col_index(letters)
        return col

    def _cell_value(self, c, v_tag: str, is_tag: str):
        t = c.get("t", "n")
        v = None
        inline = None
        for child in c:
            if child.tag == v_tag:
                v = child.text
            elif child.tag == is_tag:
                inline = child
        if t == "n" and v is not None:
            x = float(v)
            if not math.isfinite(x):
                return None
            s = c.get("s")
            if s is not None and int(s) in self.date_styles:
                try:
                    ts = self._to_ts(x)
                except OverflowError:
                    return None
                return (ts.strftime("%Y-%m-%d %H:%M:%S"), None, ts)
            return (_number_text(x), x, None)
        if t == "inlineStr":
            text = _text_of(inline) if inline is not None else ""
            return (text, None, None) if text != "" else None
        if v is None or t == "e":
            return None
        if t == "s":
            text = self.shared[int(v)]
            return (text, None, None) if text != "" else None
        if t == "str":
            return (v, None, None) if v != "" else None
        if t == "b":
            return ("TRUE" if v.strip() in ("1", "true") else "FALSE", None, None)
        if t == "d":
            ts = _dt.datetime.fromisoformat(v.strip())
            return (ts.strftime("%Y-%m-%d %H:%M:%S"), None, ts)
        raise WorkbookError(f"unknown cell type {t}")


def _decode_into(out: dict[str, list], path: str, content: bytes, wanted: Sequence[str]) -> Iterator[None]:
    """Append one file's tagged output rows to the column lists ``out``,
    pausing whenever a chunk is full so that the caller can hand it on."""
    def add(kind, sheet=None, row=None, col=None, text=None, num=None, ts=None,
            n_rows=None, n_cols=None, reason=None):
        for values, v in zip(out.values(), (kind, path, sheet, row, col, text, num, ts, n_rows, n_cols, reason)):
            values.append(v)

    if content[:8] == CFB_SIGNATURE:
        add("reject", reason="unsupported_format")
        return
    try:
        wb = _Workbook(content)
        if not wb.sheets:
            raise WorkbookError("no sheets")
        for name, part in wb.sheets:
            n_rows = n_cols = 0
            keep = name in wanted
            for row, col, text, num, ts in wb.cells(part):
                n_rows, n_cols = max(n_rows, row + 1), max(n_cols, col + 1)
                if keep:
                    add("cell", name, row, col, text, num, ts)
                    if len(out["kind"]) >= OUTPUT_CHUNK_ROWS:
                        yield
            add("sheet", name, n_rows=n_rows, n_cols=n_cols)
    except (WorkbookError, zipfile.BadZipFile, ET.ParseError, KeyError, ValueError, IndexError,
            EOFError, OSError, OverflowError, zipfile.LargeZipFile, RuntimeError, zlib.error):
        add("reject", reason="corrupt")


def _empty_columns() -> dict[str, list]:
    return {name: [] for name in DECODED.fieldNames()}


def decode_workbook(path: str, content: bytes, wanted: Sequence[str] = DEFAULT_SHEETS) -> list[dict]:
    """Decode one file into tagged output rows (see module docstring)."""
    out = _empty_columns()
    for _ in _decode_into(out, path, content, wanted):
        pass
    fields = {"cell": ("sheet", "row", "col", "text", "num", "ts"), "sheet": ("sheet", "n_rows", "n_cols"),
              "reject": ("reason",)}
    rows = [dict(zip(out, values)) for values in zip(*out.values())]
    rejected = [r for r in rows if r["kind"] == "reject"]
    return [{k: r[k] for k in ("kind", "path", *fields[r["kind"]])} for r in rejected or rows]


def _frame(cols: dict[str, list]) -> pd.DataFrame:
    df = pd.DataFrame({name: pd.Series(values, dtype=object) for name, values in cols.items()})
    df["num"] = pd.to_numeric(df["num"], errors="coerce").astype("float64")
    df["ts"] = np.array(cols["ts"], "datetime64[us]")  # nanoseconds would end in 2262
    return df


def _decode_batches(wanted: Sequence[str], stored: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending = _empty_columns()

        def chunk() -> pd.DataFrame:
            frame = _frame(pending)
            for values in pending.values():
                values.clear()
            return frame

        for batch in batches:
            for path, content in zip(batch["path"], batch["content"] if stored else map(read_file, batch["path"])):
                for _ in _decode_into(pending, path, bytes(content), wanted):
                    yield chunk()
                if len(pending["kind"]) >= OUTPUT_CHUNK_ROWS:
                    yield chunk()
        if pending["kind"]:
            yield chunk()
    return run


def decode_workbooks(files: DataFrame, sheet_names: Sequence[str] = DEFAULT_SHEETS) -> DataFrame:
    """The tagged decode of every file: one distributed pass over the bytes.
    Files without a ``content`` column are read from their ``path``, one at a time."""
    stored = "content" in files.columns
    return files.select("path", *(["content"] if stored else [])).mapInPandas(_decode_batches(tuple(sheet_names), stored), DECODED)


def read_workbook_cells(files: DataFrame, sheet_names: Sequence[str] = DEFAULT_SHEETS
                        ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(cells, sheets, rejects) of workbook files (path, content). The three
    are views of one decode; materialize it first when reading more than one
    of them, so each file is decoded once."""
    return split_decoded(decode_workbooks(files, sheet_names))


def split_decoded(decoded: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(cells, sheets, rejects) from a tagged decode; a rejected file keeps neither cells nor sheets."""
    rejects = decoded.filter(F.col("kind") == "reject").select("path", "reason")
    decoded = decoded.join(rejects.select("path").distinct(), "path", "left_anti")
    cells = decoded.filter(F.col("kind") == "cell").select("path", "sheet", "row", "col", "text", "num", "ts")
    sheets = decoded.filter(F.col("kind") == "sheet").select("path", "sheet", "n_rows", "n_cols")
    return cells, sheets, rejects
