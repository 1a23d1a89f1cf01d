"""Turning workbook cells into tables, relationally.

Hand-kept sheets put a header somewhere on the page, named by marker cells, with data rows below
it until the first blank row. Instead of walking a sheet row by row, the header row and marker
columns are found with conditional aggregates per file and sheet, the end of the block with one
window over the file's filled row numbers, and the fields of each data row with one grouped
aggregate. All of it is partitioned by file, so many workbooks are shaped in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_FILE = ["file", "sheet"]


def sheet_table(cells: DataFrame, fields: dict[str, tuple[str, int]], anchor: str,
                header_row: int | None = None, span: tuple[str, str] | None = None) -> DataFrame:
    """Rows of the data block under a header, one column per field (cell text) plus ``<field>_is_text``.

    ``fields`` maps an output name to ``(marker, offset)``: the field sits ``offset`` columns
    right of the header cell whose trimmed text is ``marker``. The header row is the first row
    holding ``anchor`` (or the fixed ``header_row``). Data rows start below it and end before the
    first row with no filled cell between the columns of the ``span`` markers (default: the
    leftmost and rightmost field). Files without the markers give no rows.
    """
    c = cells.withColumn("__v", F.trim("value"))
    if header_row is None:
        hdr = c.where(F.col("__v") == anchor).groupBy(*_FILE).agg(F.min("row").alias("__hrow"))
    else:
        hdr = c.select(*_FILE).distinct().withColumn("__hrow", F.lit(header_row))
    markers = sorted({m for m, _ in fields.values()} | set(span or ()))
    # Headers, positions and ends are one row per sheet. Without the hint Spark may broadcast all cells instead, as
    # the workbooks they come from are small files.
    on_hdr = c.join(F.broadcast(hdr), _FILE).where(F.col("row") == F.col("__hrow"))
    pos = on_hdr.groupBy(*_FILE, "__hrow").agg(
        *[F.min(F.when(F.col("__v") == m, F.col("col"))).alias(f"__m{i}") for i, m in enumerate(markers)])
    mcol = {m: F.col(f"__m{i}") for i, m in enumerate(markers)}
    field_cols = {name: mcol[m] + F.lit(off) for name, (m, off) in fields.items()}
    if span:
        lo, hi = mcol[span[0]], mcol[span[1]]
    else:
        lo = F.least(*field_cols.values())
        hi = F.greatest(*field_cols.values())
    pos = pos.select(*_FILE, "__hrow", *[v.alias(f"__f_{k}") for k, v in field_cols.items()],
                     lo.alias("__lo"), hi.alias("__hi"))

    body = c.join(F.broadcast(pos), _FILE).where(F.col("row") > F.col("__hrow"))
    filled = (body.where(F.col("col").between(F.col("__lo"), F.col("__hi")) & (F.col("__v") != ""))
              .select(*_FILE, "row", "__hrow").distinct())
    w = Window.partitionBy(*_FILE).orderBy("row")
    prev = F.coalesce(F.lag("row").over(w), F.col("__hrow"))
    gaps = filled.withColumn("__gap", F.when(F.col("row") - prev > 1, prev + 1))
    ends = gaps.groupBy(*_FILE).agg(F.coalesce(F.min("__gap"), F.max("row") + 1).alias("__end"))

    rows = body.join(F.broadcast(ends), _FILE).where(F.col("row") < F.col("__end"))
    aggs = []
    for name in fields:
        at = F.col("col") == F.col(f"__f_{name}")
        aggs.append(F.max(F.when(at, F.col("value"))).alias(name))
        aggs.append(F.coalesce(F.bool_or(F.when(at, F.col("is_text"))), F.lit(False)).alias(f"{name}_is_text"))
    return rows.groupBy(*_FILE, "row").agg(*aggs)


def header_table(cells: DataFrame, names: list[str], header_row: int) -> DataFrame:
    """Rows below a fixed header row, one column per named header cell (text as stored).

    Columns are found by their header text, so reordered columns still land right; a missing
    header gives a NULL column. Data runs to the last filled row.
    """
    fields = {n: (n, 0) for n in names}
    c = cells.withColumn("__v", F.trim("value"))
    hdr = c.where(F.col("row") == header_row).groupBy(*_FILE).agg(
        *[F.min(F.when(F.col("__v") == n, F.col("col"))).alias(f"__f{i}") for i, n in enumerate(names)])
    rows = c.join(F.broadcast(hdr), _FILE).where(F.col("row") > header_row)
    aggs = [F.max(F.when(F.col("col") == F.col(f"__f{i}"), F.col("value"))).alias(n)
            for i, n in enumerate(fields)]
    return rows.groupBy(*_FILE, "row").agg(*aggs)
