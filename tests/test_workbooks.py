"""Workbook cells and sheet shaping, on small workbooks written by the test itself."""

from __future__ import annotations

import io
import os
import zipfile

import pytest

from starloom.operators.sheets import header_table
from starloom.plans import staffing
from starloom.sources.workbooks import (UnreadableWorkbook, column_number, excel_date, workbook_cells,
                                       workbook_file_cells)

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RNS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _letters(n: int) -> str:
    s = ""
    while n:
        n, r = divmod(n - 1, 26)
        s = chr(65 + r) + s
    return s


def make_workbook(sheets: dict[str, list[tuple[int, int, object]]], inline_text: bool = False) -> bytes:
    """A small .xlsx: text as shared strings (or inline strings), numbers as numbers."""
    shared: list[str] = []
    parts = {}
    for i, (name, cells) in enumerate(sheets.items(), 1):
        rows: dict[int, list] = {}
        for r, c, v in cells:
            rows.setdefault(r, []).append((c, v))
        body = []
        for r in sorted(rows):
            body.append(f'<row r="{r}">')
            for c, v in sorted(rows[r], key=lambda x: x[0]):
                ref = f"{_letters(c)}{r}"
                if isinstance(v, (int, float)):
                    body.append(f'<c r="{ref}"><v>{v}</v></c>')
                elif inline_text:
                    body.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
                else:
                    shared.append(str(v))
                    body.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
            body.append("</row>")
        parts[f"xl/worksheets/sheet{i}.xml"] = f'<worksheet xmlns="{NS}"><sheetData>{"".join(body)}</sheetData></worksheet>'
    parts["xl/workbook.xml"] = (f'<workbook xmlns="{NS}" xmlns:r="{RNS}"><sheets>'
                                + "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>'
                                          for i, n in enumerate(sheets, 1)) + "</sheets></workbook>")
    parts["xl/_rels/workbook.xml.rels"] = (f'<Relationships xmlns="{PKG}">' + "".join(
        f'<Relationship Id="rId{i}" Type="{RNS}/worksheet" Target="worksheets/sheet{i}.xml"/>'
        for i in range(1, len(sheets) + 1)) + "</Relationships>")
    parts["xl/sharedStrings.xml"] = f'<sst xmlns="{NS}">' + "".join(
        f"<si><r><t>{s[:1]}</t></r><r><t>{s[1:]}</t></r></si>" for s in shared) + "</sst>"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for k, v in parts.items():
            zf.writestr(k, v)
    return buf.getvalue()


def test_column_number():
    assert [column_number(x) for x in ("A", "Z", "AA", "AZ", "BA")] == [1, 26, 27, 52, 53]


def test_file_cells_resolve_shared_inline_and_rich_text():
    cells = [(1, 1, "Nr."), (1, 2, "Größe, Zürich"), (2, 1, 1), (2, 28, 2.5), (4, 3, "x")]
    for inline in (False, True):
        got = list(workbook_file_cells("f", make_workbook({"S": cells, "Other": [(1, 1, "y")]}, inline), {"S"}))
        assert got == [("f", "S", 1, 1, "Nr.", True), ("f", "S", 1, 2, "Größe, Zürich", True),
                       ("f", "S", 2, 1, "1", False), ("f", "S", 2, 28, "2.5", False), ("f", "S", 4, 3, "x", True)]


def test_workbook_cells_reads_a_folder(spark, workdir):
    for i in range(3):
        with open(os.path.join(workdir, f"book{i}.xlsx"), "wb") as fh:
            fh.write(make_workbook({"Sheet": [(1, 1, f"file {i}"), (2, 2, i)]}))
    with open(os.path.join(workdir, "notes.txt"), "w") as fh:
        fh.write("not a workbook")
    rows = workbook_cells(spark, workdir).collect()
    assert len(rows) == 6
    assert {(os.path.basename(r.file), r.row, r.col, r.value) for r in rows if r.row == 2} == \
        {(f"book{i}.xlsx", 2, 2, str(i)) for i in range(3)}


def test_excel_date(spark):
    df = spark.createDataFrame([("45292",), ("45292.75",), ("2024-01-01",), ("soon",), (None,)], "v string")
    got = [r[0] for r in df.select(excel_date("v")).collect()]
    assert [str(g) if g else None for g in got] == ["2024-01-01", "2024-01-01", "2024-01-01", None, None]


def _cells_df(spark, cells, sheet="Sprint", file="f1"):
    rows = [(file, sheet, r, c, str(v), isinstance(v, str)) for r, c, v in cells]
    return spark.createDataFrame(rows, "file string, sheet string, row int, col int, value string, is_text boolean")


# A made-up staffing sheet: title rows, header on row 3 starting in column 2, blocks with names once,
# a subtotal row, a text month cell, a '-' cell, then a blank row and notes that must be ignored.
MONTHS = ["Jan", "Feb", "Mär", "Apr", "Mai", "Jun", "Jul", "Aug", "Sep", "Okt", "Nov", "Dez"]
SHEET = ([(1, 2, "Planung 2024"), (3, 2, "Nr."), (3, 3, "Projektname"), (3, 4, "MA")]
         + [(3, 5 + i, m) for i, m in enumerate(MONTHS)]
         + [(4, 2, 1), (4, 3, "Alpha"), (4, 4, "ABC"), (4, 5, 2), (4, 6, "-"), (4, 16, 1.5),
            (5, 4, "XYZ"), (5, 5, 1),
            (6, 4, "Alpha gesamt"), (6, 5, 3),
            (7, 2, 2), (7, 3, "DEAL Gamma"), (7, 4, "ABC"), (7, 7, 4),
            (8, 2, 3), (8, 3, "Beta"), (8, 4, "MA-N.N"), (8, 9, 0.5),
            (9, 4, "ABC"), (9, 10, "n.a."), (9, 11, 7),
            (10, 4, "QQQ"), (10, 5, 9),
            (11, 4, "ABC"), (11, 8, 2),
            (13, 3, "Hinweis"), (13, 5, 99)])


def test_staffing_rows_find_the_block(spark):
    rows = {r.row: r for r in staffing.staffing_rows(_cells_df(spark, SHEET)).collect()}
    assert sorted(rows) == [4, 5, 7, 8, 10, 11]
    assert rows[5].project_name == "Alpha" and rows[11].project_name == "Beta"
    assert (rows[4].m1, rows[4].m2, rows[4].m12, rows[4].m3) == (2.0, 0.0, 1.5, 0.0)


def test_staffing_sheet_plan(spark):
    cells = _cells_df(spark, SHEET).unionByName(_cells_df(spark, SHEET, file="f2"))
    projects = spark.createDataFrame([(1, "alpha "), (2, "Beta"), (3, "Beta2")], "project_id bigint, project_name string")
    persons = spark.createDataFrame([(10, "ABC"), (11, "xyz"), (12, "DUP"), (13, "DUP")], "person_id bigint, initials string")
    got = sorted(tuple(r) for r in staffing.staffing_sheet_plan(cells, projects, persons, 2024).collect())
    # both files carry the same lines, so every value is doubled
    from decimal import Decimal as D
    assert got == [(1, "Alpha", 10, 20240101, D("4.0000")), (1, "Alpha", 10, 20241201, D("3.0000")),
                   (1, "Alpha", 11, 20240101, D("2.0000")),
                   (2, "Beta", 0, 20240501, D("1.0000")), (2, "Beta", 10, 20240401, D("4.0000"))]


def test_only_one_row_per_sheet_is_broadcast(spark):
    plan = staffing.staffing_rows(_cells_df(spark, SHEET))._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join Inner" in line]
    assert joins and all("rightHint=(strategy=broadcast)" in line for line in joins)


def test_header_table_finds_columns_by_name(spark):
    cells = [(1, 1, "Alte Projekte"), (2, 1, "B"), (2, 2, "A"), (3, 1, "b1"), (3, 2, "a1"), (5, 2, "a2")]
    got = sorted(tuple(r)[2:] for r in header_table(_cells_df(spark, cells), ["A", "B", "C"], 2).collect())
    assert got == [(3, "a1", "b1", None), (5, "a2", None, None)]


def test_unreadable_workbook_is_named(spark, workdir):
    with pytest.raises(UnreadableWorkbook, match="broken.xlsx"):
        list(workbook_file_cells("broken.xlsx", b"not a zip archive"))
    # made-up corrupt file among good ones: the folder read fails and names the file
    with open(os.path.join(workdir, "good.xlsx"), "wb") as fh:
        fh.write(make_workbook({"S": [(1, 1, "x")]}))
    with open(os.path.join(workdir, "broken.xlsx"), "wb") as fh:
        fh.write(b"not a zip archive")
    with pytest.raises(Exception, match="unreadable workbook .*broken.xlsx"):
        workbook_cells(spark, workdir).collect()
