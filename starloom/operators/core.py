"""Relational building blocks shared by the jobs.

Every operator is lazy: it takes DataFrames and returns a DataFrame, never collects table data
and never reads the clock.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.keys import UNKNOWN_ID


def _cols(cs) -> list:
    if isinstance(cs, (str, Column)):
        return [cs]
    return list(cs)


def nulls_last_form(c: Column, data_type: T.DataType) -> Column:
    """A value that sorts like ``c``, with nulls inside lists and structs after all other values."""
    if isinstance(data_type, T.StructType):
        parts = [part for f in data_type.fields for part in (c[f.name].isNull(), nulls_last_form(c[f.name], f.dataType))]
        return F.when(c.isNotNull(), F.struct(*[p.alias(f"_{i}") for i, p in enumerate(parts)]))
    if isinstance(data_type, T.ArrayType):
        return F.transform(c, lambda x: F.struct(x.isNull().alias("_0"), nulls_last_form(x, data_type.elementType).alias("_1")))
    return F.to_json(c) if isinstance(data_type, T.MapType) else c


def tie_break(df: DataFrame, skip=()) -> list[Column]:
    """Ascending order over the remaining columns as they stand in the table, nulls last, to make an order total."""
    return [nulls_last_form(F.col(f.name), f.dataType).asc_nulls_last() for f in df.schema.fields if f.name not in skip]


def keep_first(df: DataFrame, keys, order: Sequence[Column], total: bool = True) -> DataFrame:
    """One row per key: the first by ``order``.

    With ``total`` the order is completed by :func:`tie_break`, so rows that tie on ``order``
    but differ elsewhere still give one reproducible winner. ``row_number() == 1`` lets Spark
    insert a partial window-group limit before the shuffle, so repeated versions are thinned
    on the map side.
    """
    order = list(order) + (tie_break(df) if total else [])
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def exists_flag(df: DataFrame, col: str, ids: DataFrame, id_col: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``df[col]`` occurs in ``ids[id_col]``.

    The id side is reduced to distinct values first, so it can never multiply rows; adaptive
    execution broadcasts it once its runtime size is known to be small.
    """
    hits = ids.select(F.col(id_col).alias("__hit_id")).where(F.col("__hit_id").isNotNull()).distinct()
    out = df.join(hits, df[col] == hits["__hit_id"], "left")
    return out.withColumn(flag, F.col("__hit_id").isNotNull()).drop("__hit_id")


def known_or_unknown(df: DataFrame, col: str, ids: DataFrame, id_col: str) -> DataFrame:
    """Keep ``df[col]`` when it is a known id, else the unknown sentinel -1 (NULL included)."""
    out = exists_flag(df, col, ids, id_col, "__known")
    return out.withColumn(col, F.when(F.col("__known"), F.col(col)).otherwise(F.lit(UNKNOWN_ID)).cast("bigint")) \
        .drop("__known")


def lookup(df: DataFrame, on: Column | str, dim: DataFrame, dim_key: str, value: str, out: str,
           default=UNKNOWN_ID, df_key: str | None = None) -> DataFrame:
    """Left equi-join from a business key to a value of a dimension; a failed lookup gives ``default``.

    ``dim`` must be unique on ``dim_key``.
    """
    d = dim.select(F.col(dim_key).alias("__lk"), F.col(value).alias("__lv"))
    left_key = F.col(on) if isinstance(on, str) else on
    tmp = df.withColumn("__lkey", left_key)
    j = tmp.join(d, tmp["__lkey"] == d["__lk"], "left")
    return j.withColumn(out, F.coalesce(F.col("__lv"), F.lit(default))).drop("__lk", "__lv", "__lkey")


def days_between(start: str, end: str, lower=None, upper=None) -> Column:
    """List of the calendar days from ``start`` to ``end`` (dates, both inclusive).

    The interval is clamped to ``[lower, upper]`` first, so open ends such as 9999-12-31 stay
    short; a start after its end gives no days.
    """
    s = F.col(start)
    e = F.col(end)
    if lower is not None:
        s = F.greatest(s, F.lit(lower).cast("date"))
    if upper is not None:
        e = F.least(e, F.lit(upper).cast("date"))
    return F.when(s <= e, F.sequence(s, e)).otherwise(F.array().cast("array<date>"))


def expand_days(df: DataFrame, start: str, end: str, out: str = "day",
                lower=None, upper=None) -> DataFrame:
    """One row for each of the :func:`days_between` ``start`` and ``end``."""
    return df.withColumn(out, F.explode(days_between(start, end, lower, upper)))


def fill_down(df: DataFrame, col: str, partition, order) -> DataFrame:
    """Carry the last non-null value forward within a partition."""
    w = Window.partitionBy(*_cols(partition)).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(col, F.last(col, ignorenulls=True).over(w))


def add_member_unless_present(df: DataFrame, key: str, row: dict) -> DataFrame:
    """Append a constant member unless its key already occurs in ``df``."""
    spark = df.sparkSession
    member = spark.createDataFrame([tuple(row.get(f.name) for f in df.schema.fields)], df.schema)
    return df.unionByName(member.join(df.select(key), key, "left_anti"))
