"""Calendar feeds of the planning cubes: each cube lists its own days, the feeds describe their periods.

Days before ``FIRST_DAY`` and repeated days don't count. Periods are labelled ``yyyy``, ``yyyy-Qn``,
``yyyy-MM`` and ``yyyy-Www`` (ISO year and week).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import (
    date_key, day_label, iso_week_label, iso_weekday, month_label, quarter_label, week_monday, year_label,
)
from starloom.plans.calendar import MONTH_NAMES_DE, WEEKDAY_NAMES_DE

FIRST_DAY = dt.date(2022, 1, 1)
LABELS = {"year": year_label, "quarter": quarter_label, "month": month_label, "week": iso_week_label}


def listed_days(cube_days: DataFrame) -> DataFrame:
    return cube_days.where(F.col("day") >= F.lit(FIRST_DAY)).select(F.col("cube_id").cast("bigint"), "day").distinct()


def _by_level(values: dict[str, Column]) -> Column:
    """The value of the row's ``level``."""
    return F.coalesce(*[F.when(F.col("level") == level, value) for level, value in values.items()])


def period_attributes(cube_days: DataFrame) -> DataFrame:
    """Number, first and last day and neighbours of every period that holds a listed day.

    The days are those of the whole calendar period, and the neighbours those of the calendar, listed or not.
    """
    starts = {"year": F.trunc("day", "year"), "quarter": F.trunc("day", "quarter"), "month": F.trunc("day", "month"),
              "week": week_monday("day")}
    periods = listed_days(cube_days).select("cube_id", F.inline(F.array(*[
        F.struct(F.lit(level).alias("level"), start.alias("first")) for level, start in starts.items()]))).distinct()
    first = F.col("first")
    last = _by_level({"year": F.date_sub(F.add_months(first, 12), 1), "quarter": F.date_sub(F.add_months(first, 3), 1),
                      "month": F.last_day(first), "week": F.date_add(first, 6)})
    number = _by_level({"year": F.year(first), "quarter": F.quarter(first), "month": F.month(first), "week": F.weekofyear(first)})
    periods = periods.withColumn("last", last)

    def label(day: Column) -> Column:
        return _by_level({level: of(day) for level, of in LABELS.items()})

    return periods.select("cube_id", "level", label(first).alias("period"), number.alias("period_index"),
                          date_key("first").alias("first_day"), date_key("last").alias("last_day"),
                          label(F.date_sub(first, 1)).alias("prev_period"), label(F.date_add("last", 1)).alias("next_period"))


def _dotted(label: Column) -> Column:
    return F.replace(label, F.lit("-"), F.lit("."))


def day_hierarchy(cube_days: DataFrame) -> DataFrame:
    """Edges of each cube's two day trees: through weeks, and with dotted labels from months to days.

    A week belongs to a month by its share of listed workdays there, out of five.
    """
    days = listed_days(cube_days)
    year, quarter, month, week = (of("day") for of in LABELS.values())
    dotted_year = F.concat(year, F.lit("."))
    edges = [(F.lit("Total"), year, 1), (year, quarter, 2), (quarter, month, 3), (week, day_label("day"), 5),
             (F.lit("Total."), dotted_year, 6), (dotted_year, _dotted(quarter), 7), (_dotted(quarter), _dotted(month), 8),
             (_dotted(month), day_label("day"), 9)]
    tree = days.select("cube_id", F.inline(F.array(*[
        F.struct(parent.alias("parent"), child.alias("child"), F.lit(1.0).alias("weight"), F.lit(key).alias("sort_key"))
        for parent, child, key in edges]))).distinct()
    weeks = (days.where(iso_weekday("day") <= 5).groupBy("cube_id", month.alias("parent"), week.alias("child"))
             .agg((F.count("*") / 5).alias("weight")).withColumn("sort_key", F.lit(4)))
    return tree.unionByName(weeks)


def month_workdays(cube_days: DataFrame) -> DataFrame:
    """Listed days and workdays (Monday to Friday) of each quarter, month and part of a week in one month."""
    parts = listed_days(cube_days).groupBy(
        "cube_id", *[LABELS[level]("day").alias(level) for level in ("quarter", "month", "week")]).agg(
        F.count("*").alias("days"), F.count_if(iso_weekday("day") <= 5).alias("workdays"))
    none = F.lit("")
    levels = [("segment", F.col("month"), F.col("week")), ("month", F.col("month"), none), ("quarter", none, none)]
    rows = parts.select("cube_id", "days", "workdays", F.inline(F.array(*[
        F.struct(F.lit(level).alias("level"), F.col("quarter"), month.alias("month"), week.alias("week"))
        for level, month, week in levels])))
    return rows.groupBy("cube_id", "level", "quarter", "month", "week").agg(
        F.sum("days").cast("int").alias("days"), F.sum("workdays").cast("int").alias("workdays"))


def day_attributes(cube_days: DataFrame) -> DataFrame:
    """Calendar attributes of every year, quarter, month, week and day, and of the dotted quarters and months.

    Attributes that an element lacks are 0 or empty. A week across two months or years takes the
    greatest value of its listed days, column by column.
    """
    day = F.col("day")
    month, weekday = F.month(day), iso_weekday(day)

    def name(names: list[str], number: Column) -> Column:
        return F.element_at(F.array(*map(F.lit, names)), number)

    in_month = {"quarter": F.quarter(day), "month": month, "year_month": F.year(day) * 100 + month,
                "month_name_de": name(MONTH_NAMES_DE, month), "month_name_en": F.date_format(day, "MMMM")}
    in_week = {"iso_week": F.weekofyear(day)}
    in_day = {"weekday": weekday, "weekday_name_de": name(WEEKDAY_NAMES_DE, weekday), "weekday_name_en": F.date_format(day, "EEEE"),
              "is_weekend": (weekday >= 6).cast("int"), "day_of_year": F.dayofyear(day),
              "is_end_of_month": (day == F.last_day(day)).cast("int")}
    attributes = {"year": F.year(day)} | in_month | in_week | in_day
    year, quarter, month_id, week = (of("day") for of in LABELS.values())
    elements = [(year, {}), (quarter, {}), (month_id, in_month), (week, in_month | in_week), (day_label("day"), attributes),
                (_dotted(quarter), {}), (_dotted(month_id), in_month)]

    def element(key: int, label: Column, has: dict[str, Column]) -> Column:
        has = {"year": F.year(day)} | has
        return F.struct(label.alias("element"), F.lit(key).alias("sort_key"), *[
            has.get(c, F.lit("" if "name" in c else 0)).alias(c) for c in attributes])

    rows = listed_days(cube_days).select("cube_id", "day", F.inline(F.array(*[
        element(key, label, has) for key, (label, has) in enumerate(elements, 1)])))
    return rows.groupBy("cube_id", "element", "sort_key").agg(
        day_label(F.min("day")).alias("first_day"), day_label(F.max("day")).alias("last_day"),
        F.count("*").cast("int").alias("days"), *[F.max(c).alias(c) for c in attributes])
