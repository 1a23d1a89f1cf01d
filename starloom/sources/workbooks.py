"""Workbook sources: a folder of ``.xlsx`` files read into one long table of cells.

A workbook is a zip archive of SpreadsheetML parts. A ``binaryFile`` scan gives one row per
file; executors open each archive with the standard library (no spreadsheet package is needed)
and stream its cells out through Arrow batches. Everything after that - finding a header by its
marker cells, filling names down, unpivoting month columns, lookups - is relational and runs in
Spark, so a folder of many workbooks is read in parallel, one file per task slot.

Cell rows: ``file, sheet, row, col, value, is_text``. ``row`` and ``col`` are 1-based; ``value``
is the cell text as stored (numbers in their written form, shared and inline strings resolved);
``is_text`` tells strings from numbers, booleans and dates. Empty cells produce no row.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CELL_SCHEMA = "file string, sheet string, row int, col int, value string, is_text boolean"

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_REF = re.compile(r"([A-Z]+)(\d+)")
# Cells are emitted in chunks of this many rows, so one large sheet never builds one huge frame.
_CHUNK = 50_000


def column_number(letters: str) -> int:
    """``A`` -> 1, ``Z`` -> 26, ``AA`` -> 27."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text_of(elem) -> str:
    """Concatenated ``t`` texts below an element (plain or rich-text runs)."""
    return "".join(t.text or "" for t in elem.iter(f"{_MAIN}t"))


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        data = zf.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    root = ElementTree.fromstring(data)
    return [_text_of(si) for si in root.iter(f"{_MAIN}si")]


def _sheet_parts(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    wb = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {}
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        target = rel.get("Target", "")
        target = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        targets[rel.get("Id")] = target
    out = []
    for sheet in wb.iter(f"{_MAIN}sheet"):
        part = targets.get(sheet.get(f"{_REL}id"))
        if part:
            out.append((sheet.get("name"), part))
    return out


def _cell_value(c, shared: list[str]) -> tuple[str | None, bool]:
    kind = c.get("t", "n")
    if kind == "inlineStr":
        is_elem = c.find(f"{_MAIN}is")
        return (_text_of(is_elem) if is_elem is not None else None), True
    v = c.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None, False
    if kind == "s":
        idx = int(v.text)
        return (shared[idx] if 0 <= idx < len(shared) else None), True
    if kind == "str":
        return v.text, True
    return v.text, False


class UnreadableWorkbook(ValueError):
    """A file in a workbook folder is not a readable ``.xlsx`` archive."""


def workbook_file_cells(name: str, content: bytes, sheets: set[str] | None = None) -> Iterator[tuple]:
    """Cells of one workbook as (file, sheet, row, col, value, is_text) tuples.

    A file that is not a readable workbook fails with :class:`UnreadableWorkbook` naming it.
    """
    try:
        yield from _file_cells(name, content, sheets)
    except (zipfile.BadZipFile, KeyError, ElementTree.ParseError) as exc:
        raise UnreadableWorkbook(f"unreadable workbook {name}: {exc}") from exc


def _file_cells(name: str, content: bytes, sheets: set[str] | None) -> Iterator[tuple]:
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = _shared_strings(zf)
        for sheet_name, part in _sheet_parts(zf):
            if sheets is not None and sheet_name not in sheets:
                continue
            with zf.open(part) as fh:
                row_no = 0
                for _, elem in ElementTree.iterparse(fh, events=("end",)):
                    if elem.tag != f"{_MAIN}row":
                        continue
                    row_no = int(elem.get("r", row_no + 1))
                    col_no = 0
                    for c in elem.iter(f"{_MAIN}c"):
                        m = _REF.match(c.get("r", ""))
                        col_no = column_number(m.group(1)) if m else col_no + 1
                        value, is_text = _cell_value(c, shared)
                        if value is not None and value != "":
                            yield name, sheet_name, row_no, col_no, value, is_text
                    elem.clear()


def _cells_udf(sheets: set[str] | None):
    import pandas as pd

    columns = ["file", "sheet", "row", "col", "value", "is_text"]

    def parse(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                buf = []
                for cell in workbook_file_cells(path, bytes(content), sheets):
                    buf.append(cell)
                    if len(buf) >= _CHUNK:
                        yield pd.DataFrame(buf, columns=columns)
                        buf = []
                if buf:
                    yield pd.DataFrame(buf, columns=columns)
    return parse


def workbook_cells(spark: SparkSession, folder: str, sheets: list[str] | None = None,
                   pattern: str = "*.xlsx") -> DataFrame:
    """All cells of the workbooks below ``folder`` (recursively), optionally only the named sheets.

    Files are read whole by the ``binaryFile`` source (workbooks are small next to the fact
    tables); each file becomes cells on the executor that reads it. The session's
    ``spark.sql.execution.arrow.maxBytesPerBatch`` bounds how much file content one Arrow batch
    carries into Python, and cells leave in chunks, so memory per task stays bounded.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))
    wanted = set(sheets) if sheets else None
    return files.mapInPandas(_cells_udf(wanted), CELL_SCHEMA)


def excel_date(c) -> F.Column:
    """A date cell's value: an Excel day serial (1900 system) or ``yyyy-MM-dd`` text, else NULL."""
    col = F.col(c) if isinstance(c, str) else c
    serial = col.try_cast("double")
    as_serial = F.date_add(F.lit("1899-12-30").cast("date"), F.floor(serial).cast("int"))
    as_text = F.try_to_date(F.substring(col, 1, 10), "yyyy-MM-dd")
    return F.when(serial.isNotNull(), as_serial).otherwise(as_text)
