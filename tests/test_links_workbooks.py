"""Listing-page links and walks; workbook decoding from bytes."""

import datetime as dt
import io
import zipfile

import pytest

from tidygrid.operators import links as L
from tidygrid.plans import downloads
from tidygrid.sources.workbooks import decode_workbook, decode_workbooks, split_decoded

from helpers import collect_set

BASE = "https://site.test/daily?zone=z1&page="


def page(n, body, next_href=None, active=False):
    nxt = ""
    if next_href:
        cls = "page-link active" if active else "page-link"
        nxt = f'<a class="{cls}" rel="next" href="{next_href}">Next</a>'
    return (n, f"{BASE}{n}", f"<html><body>{body}{nxt}</body></html>")


def pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_extract_links_rules(spark):
    body = ("<!-- <a href='/download/old.xlsm'>x</a> --><script>var s='<a href=\"/download/s.xlsm\">';</script>"
            "<a name='top'></a><A HREF=\"/download/a.xlsm?v=2&amp;s=1#x\" class=\"btn\">a</A>"
            "<a href='../download/b%20c.xlsm' rel=nofollow>b</a><a href=/Download/a.xlsm>m</a>"
            "<a class=\"x\" title=\"a>b\" href=\"d/e.xlsm\">e</a>"
            "<a href=/download/f title=it's>f</a><a title=say\"so href='g' >g</a>")
    df = L.extract_links(pages_df(spark, [page(1, body)]))
    got = collect_set(df, "pos", "url", "rel", "css_class")
    assert got == [(0, "https://site.test/download/a.xlsm?v=2&s=1#x", None, "btn"),
                   (1, "https://site.test/download/b%20c.xlsm", "nofollow", None),
                   (2, "https://site.test/Download/a.xlsm", None, None),
                   (3, "https://site.test/d/e.xlsm", None, "x"),
                   (4, "https://site.test/download/f", None, None), (5, "https://site.test/g", None, None)]
    names = collect_set(L.link_file_names(df), "pos", "file_name")
    assert names == [(0, "a.xlsm"), (1, "b%20c.xlsm"), (4, "f")]


def test_next_link_is_exact_class(spark):
    rows = [page(1, "", f"{BASE}2", active=True), page(2, "", "?zone=z1&amp;page=3"), page(3, "")]
    nxt = collect_set(L.next_page_links(L.extract_links(pages_df(spark, rows))), "page_id", "next_url")
    assert nxt == [(2, f"{BASE}3")]


def _chain(spark, n, cycle=False):
    rows = []
    for i in range(1, n + 1):
        target = f"{BASE}{i + 1}" if i < n else (f"{BASE}1" if cycle else None)
        rows.append(page(i, f'<a href="/download/daily/z1/f{i}.xlsm">f</a>', target))
    seeds = spark.createDataFrame([(10, "z1", "daily", f"{BASE}1"), (11, "z1", "monthly", f"{BASE}1")],
                                  "seed_id long, archive string, listing string, url string")
    return pages_df(spark, rows), seeds


def test_walk_caps_and_cycles(spark):
    pages, seeds = _chain(spark, 140)
    walk = downloads.page_walk(pages, seeds)
    counts = dict(collect_set(walk.groupBy("seed_id").count(), "seed_id", "count"))
    assert counts == {10: 131, 11: 132}
    assert collect_set(walk.filter("seed_id = 10 and page_no in (1, 131)"), "page_no", "page_id") == [(1, 1), (131, 131)]
    short, seeds = _chain(spark, 3, cycle=True)
    w = downloads.page_walk(short, seeds)
    assert dict(collect_set(w.groupBy("seed_id").count(), "seed_id", "count")) == {10: 131, 11: 132}
    assert collect_set(w.filter("seed_id = 10 and page_no = 131"), "page_id") == [(131 % 3 or 3,)]


def test_manifests(spark):
    rows = [page(1, '<a href="/download/daily/z1/a.xlsm?v=2#x">a</a><a href="/download/daily/z1/b.xlsm">b</a>'
                    '<a href="/download/daily/z1/a%20b.xlsm">ab</a><a href="/Download/daily/z1/c.xlsm">c</a>'
                    '<a>none</a>', f"{BASE}2"),
            page(2, '<a href="/download/daily/z1/a.xlsm">a</a>')]
    pages = pages_df(spark, rows)
    seeds = spark.createDataFrame([(10, "z1", "daily", f"{BASE}1"), (11, "z1", "monthly", f"{BASE}1")],
                                  "seed_id long, archive string, listing string, url string")
    files = spark.createDataFrame([("/r/z1/daily/b.xlsm", "b.xlsm", 1, dt.datetime(2021, 1, 1)),
                                   ("/r/z1/daily/a b.xlsm", "a b.xlsm", 1, dt.datetime(2021, 1, 1))],
                                  "path string, file_name string, length long, modified_at timestamp_ntz")
    daily = collect_set(downloads.daily_download_manifest(pages, seeds, files), "page_no", "pos", "file_name")
    assert daily == [(1, 0, "a.xlsm"), (1, 2, "a%20b.xlsm")]
    monthly = collect_set(downloads.monthly_download_manifest(pages, seeds.filter("listing = 'daily'")
                                                              .selectExpr("11 as seed_id", "archive",
                                                                          "'monthly' as listing", "url")),
                          "page_no", "file_name")
    assert monthly == [(1, "a%20b.xlsm"), (1, "a.xlsm"), (1, "b.xlsm"), (2, "a.xlsm")]


def xlsx(sheets, shared=None, date1904=False, extra_parts=None):
    """Build workbook bytes: ``sheets`` maps a sheet name to its sheetData XML."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        pr = '<workbookPr date1904="1"/>' if date1904 else ""
        sheet_tags = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, 1))
        z.writestr("xl/workbook.xml",
                   '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                   f"{pr}<sheets>{sheet_tags}</sheets></workbook>")
        rels = "".join(f'<Relationship Id="rId{i}" Target="worksheets/sheet{i}.xml" Type="ws"/>'
                       for i, _ in enumerate(sheets, 1))
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}'
                   "</Relationships>")
        z.writestr("xl/styles.xml",
                   '<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                   '<numFmts count="1"><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/></numFmts>'
                   '<cellXfs count="4"><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/>'
                   '<xf numFmtId="4"/></cellXfs></styleSheet>')
        if shared is not None:
            items = "".join(f"<si><t>{s}</t></si>" for s in shared)
            z.writestr("xl/sharedStrings.xml",
                       f'<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">{items}</sst>')
        for i, data in enumerate(sheets.values(), 1):
            z.writestr(f"xl/worksheets/sheet{i}.xml",
                       '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                       f"<sheetData>{data}</sheetData></worksheet>")
        for name, data in (extra_parts or {}).items():
            z.writestr(name, data)
    return buf.getvalue()


FORECAST_XML = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="inlineStr"><is><t>inline</t></is></c></row>'
                '<row r="2"><c r="B2" s="1"><v>44260</v></c><c r="D2" s="2"><v>44261.5</v></c>'
                '<c r="E2" s="3"><v>12.5</v></c><c r="F2"><f>1+1</f><v>2</v></c></row>'
                '<row r="4"><c r="A4" t="e"><v>#N/A</v></c><c r="B4" t="s"><v>1</v></c>'
                '<c r="C4" t="str"><f>"x"</f><v>calc</v></c><c r="D4"><f>1/0</f></c><c r="J4" t="b"><v>1</v></c></row>')


def test_decode_workbook_cells_and_extents():
    content = xlsx({"Forecast": FORECAST_XML, "Notes": "", "Other": '<row r="9"><c r="B9"><v>1</v></c></row>'},
                   shared=["Title", ""])
    out = decode_workbook("/w/a.xlsm", content)
    cells = {(r["row"], r["col"]): (r["text"], r["num"], r["ts"]) for r in out if r["kind"] == "cell"}
    assert cells == {
        (0, 0): ("Title", None, None), (0, 2): ("inline", None, None),
        (1, 1): ("2021-03-05 00:00:00", None, dt.datetime(2021, 3, 5)),
        (1, 3): ("2021-03-06 12:00:00", None, dt.datetime(2021, 3, 6, 12)),
        (1, 4): ("12.5", 12.5, None), (1, 5): ("2", 2.0, None),
        (3, 2): ("calc", None, None), (3, 9): ("TRUE", None, None),
    }
    ext = {r["sheet"]: (r["n_rows"], r["n_cols"]) for r in out if r["kind"] == "sheet"}
    assert ext == {"Forecast": (4, 10), "Notes": (0, 0), "Other": (9, 2)}
    assert not any(r["kind"] == "cell" and r["sheet"] == "Other" for r in out)


def test_phonetic_text_is_left_out():
    from xml.etree import ElementTree as ET

    from tidygrid.sources.workbooks import _text_of
    item = "<si><r><t>Ka</t></r><r><t>nji</t></r><rPh sb='0' eb='2'><t>kana</t></rPh><phoneticPr fontId='1'/></si>"
    assert _text_of(ET.fromstring(item)) == "Kanji"


def test_decode_1904_and_rejects():
    c1904 = xlsx({"Forecast": '<row r="1"><c r="A1" s="1"><v>0</v></c></row>'}, date1904=True)
    assert [r["ts"] for r in decode_workbook("/w/b.xlsm", c1904) if r["kind"] == "cell"] == [dt.datetime(1904, 1, 1)]
    good = xlsx({"Forecast": FORECAST_XML}, shared=["Title", ""])
    assert decode_workbook("/w/t.xlsm", good[: len(good) // 2]) == [{"kind": "reject", "path": "/w/t.xlsm",
                                                                      "reason": "corrupt"}]
    legacy = bytes.fromhex("D0CF11E0A1B11AE1") + b"\0" * 64
    assert decode_workbook("/w/l.xls", legacy)[0]["reason"] == "unsupported_format"
    broken = xlsx({"Forecast": '<row r="1"><c r="A1"><v>1</v></c>'})
    assert decode_workbook("/w/x.xlsm", broken)[0]["reason"] == "corrupt"


def test_decode_job_on_spark(spark):
    files = [("/w/a.xlsm", xlsx({"Forecast": FORECAST_XML, "YesterdayGen": '<row r="2"><c r="A2" s="1"><v>44260</v></c></row>'},
                                shared=["Title", ""])),
             ("/w/bad.xlsm", b"not a zip")]
    df = spark.createDataFrame(files, "path string, content binary")
    cells, sheets, rejects = split_decoded(decode_workbooks(df))
    assert cells.count() == 9
    assert collect_set(sheets, "sheet", "n_rows", "n_cols") == [("Forecast", 4, 10), ("YesterdayGen", 2, 1)]
    assert collect_set(rejects) == [("/w/bad.xlsm", "corrupt")]


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_decode_stored_workbooks(spark, data_root, scale):
    from tidygrid.plans import workbooks
    d = f"{data_root}/{scale}"
    ext = workbooks.workbook_sheet_extents_job(spark, d)
    cells = workbooks.workbook_cells_job(spark, d)
    # Every extent bounds its sheet's cells, and is reached by one of them.
    got = (cells.groupBy("path", "sheet").agg({"row": "max", "col": "max"})
           .withColumnRenamed("max(row)", "r").withColumnRenamed("max(col)", "c")
           .join(ext, ["path", "sheet"]).collect())
    assert got and all(r.r + 1 == r.n_rows and r.c + 1 == r.n_cols for r in got)


def test_impossible_values_are_blank_and_late_dates_kept(spark):
    rows = ('<row r="1"><c r="A1" s="1"><v>2958465</v></c><c r="B1" s="1"><v>9e9</v></c>'
            '<c r="C1"><v>1e999</v></c><c r="D1"><v>7</v></c></row>')
    df = spark.createDataFrame([("/w/a.xlsm", xlsx({"Forecast": rows}))], "path string, content binary")
    cells, _, rejects = split_decoded(decode_workbooks(df))
    assert collect_set(cells, "col", "ts", "num") == [(0, dt.datetime(9999, 12, 31), None), (3, None, 7.0)]
    assert rejects.count() == 0


def test_files_larger_than_a_chunk(spark):
    rows = "".join(f'<row r="{i}"><c r="A{i}"><v>{i}</v></c><c r="B{i}"><v>1</v></c></row>' for i in range(1, 30_001))
    broken = rows + "<row"
    df = spark.createDataFrame([("/w/a.xlsm", xlsx({"Forecast": rows})), ("/w/b.xlsm", xlsx({"Forecast": broken}))],
                               "path string, content binary").coalesce(1)
    cells, sheets, rejects = split_decoded(decode_workbooks(df))
    assert collect_set(cells.groupBy("path").count()) == [("/w/a.xlsm", 60_000)]
    assert collect_set(sheets) == [("/w/a.xlsm", "Forecast", 30_000, 2)]
    assert collect_set(rejects) == [("/w/b.xlsm", "corrupt")]


def test_links_of_odd_markup(spark):
    long = "x" * 20_000
    body = (f"<a href=/download/{long}>l</a><a {long}"
            "<script>if (a <!-- b) {}</script>"
            "<a title=\"see href='/wrong'\" href='/right'>t</a><a class=\"b\"href=\"/near\">n</a>"
            "<a-x href='/no'>x</a-x><a href=''>e</a><a data-href='/no'>d</a><a href>v</a>")
    got = collect_set(L.extract_links(spark.createDataFrame([(1, "https://site.test/p", body)], "page_id long, url string, html string")),
                      "pos", "url", "css_class")
    assert [(p, u[-20:], c) for p, u, c in got] == [(0, "x" * 20, None), (1, "https://site.test/right"[-20:], None),
                                                    (2, "https://site.test/near"[-20:], "b"), (3, "https://site.test/p"[-20:], None)]
