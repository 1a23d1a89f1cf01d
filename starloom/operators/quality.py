"""Data-quality operators: declared constraints, checked before a table is written, and repairs.

Constraint checks are aggregations (partial, then final), so a table is checked in one pass
and a hot key is pre-counted on the map side; only the violation report (one row per rule)
reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(ValueError):
    """A table about to be written breaks one of its declared constraints."""


def constraint_violations(df: DataFrame, not_null: Sequence[str] = (), unique: Sequence[Sequence[str]] = (),
                          unique_where: Column | None = None) -> DataFrame:
    """One row per rule: (rule, columns, violating_rows).

    ``not_null`` columns count their NULL rows. Each key in ``unique`` counts the rows whose key
    value occurs more than once, among the rows where ``unique_where`` holds (all rows when it
    is None), which states a filtered unique index. Rules without violations give 0.
    """
    parts = []
    if not_null:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in not_null])
        parts.append(counts.select(F.inline(F.array(*[
            F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("columns"),
                     F.col(c).cast("bigint").alias("violating_rows")) for c in not_null]))))
    scope = df if unique_where is None else df.where(unique_where)
    for key in unique:
        per_key = scope.groupBy(*key).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
        parts.append(per_key.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("violating_rows"))
                     .select(F.lit("unique").alias("rule"), F.lit(",".join(key)).alias("columns"), "violating_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_constraints(df: DataFrame, name: str, not_null: Sequence[str] = (),
                      unique: Sequence[Sequence[str]] = (), unique_where: Column | None = None) -> None:
    """Raise :class:`ConstraintViolation` when ``df`` breaks a declared constraint."""
    if not not_null and not unique:
        return
    bad = [r for r in constraint_violations(df, not_null, unique, unique_where).collect() if r.violating_rows]
    if bad:
        detail = "; ".join(f"{r.rule}({r.columns}): {r.violating_rows} rows" for r in bad)
        raise ConstraintViolation(f"{name}: {detail}")


def backfill(df: DataFrame, where: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns on the rows where ``where`` holds; other rows are unchanged."""
    cond = F.coalesce(where, F.lit(False))
    return df.withColumns({c: F.when(cond, v).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_where(df: DataFrame, where: Column) -> DataFrame:
    """The rows for which ``where`` does not hold (NULL counts as not holding)."""
    return df.where(~F.coalesce(where, F.lit(False)))
