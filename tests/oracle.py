"""Compare a Spark job's result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from starloom.sources.tables import SOURCE_COLUMNS


def duckdb_rows(source_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_COLUMNS:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return format(v.quantize(decimal.Decimal("0.000001")), "f")
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return format(decimal.Decimal(repr(round(v, 6))).quantize(decimal.Decimal("0.000001")), "f")
    if isinstance(v, int):
        return format(decimal.Decimal(v).quantize(decimal.Decimal("0.000001")), "f")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def compare(df, cols_sql, rows_sql, limit_report: int = 10):
    """Assert the Spark DataFrame and the SQL rows hold the same bag of rows (same column names)."""
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols_sql], (df.columns, cols_sql)
    spark_rows = Counter(tuple(norm(v) for v in r) for r in df.collect())
    sql_rows = Counter(tuple(norm(v) for v in r) for r in rows_sql)
    only_spark = spark_rows - sql_rows
    only_sql = sql_rows - spark_rows
    msg = (f"spark rows {sum(spark_rows.values())}, sql rows {sum(sql_rows.values())}\n"
           f"only in spark: {list(only_spark.items())[:limit_report]}\n"
           f"only in sql: {list(only_sql.items())[:limit_report]}")
    assert not only_spark and not only_sql, msg
