"""Staffing workbook: the yearly sheet of planned person-days per project, person and month.

The sheet ``Sprint`` has a header row with the marker cells ``Nr.``, ``Projektname``, ``MA``,
``Jan`` and ``Dez``; the twelve month columns start at ``Jan``. A project name is written once
above its people and filled down. ``-`` and blank month cells mean 0; subtotal rows (``gesamt``
in the person cell) and rows with text in a month cell are dropped. Values above 0 become one row
per project, person and month of the sheet's year. Deal (``DEAL…``) and internal (``INTERN…``)
lines are not projects and are dropped; people are found by initials, the placeholder ``MA-N.N``
is person 0 and unknown people are dropped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.keys import UNKNOWN_ID, match_key
from starloom.operators.core import fill_down
from starloom.operators.sheets import sheet_table

STAFFING_SHEET = "Sprint"
# Header markers of the staffing sheet: row number, project name, person initials, first and last month.
NUMBER_MARKER = "Nr."
PROJECT_MARKER = "Projektname"
PERSON_MARKER = "MA"
FIRST_MONTH_MARKER = "Jan"
LAST_MONTH_MARKER = "Dez"
SUBTOTAL_TEXT = "gesamt"
PLACEHOLDER_INITIALS = "MA-N.N"
PLACEHOLDER_PERSON = 0
# Project-name prefixes of lines that are not projects (deals and internal work).
EXCLUDED_PREFIXES = ("DEAL", "INTERN")

STAFFING_COLUMNS = ["project_id", "project_name", "person_id", "date_key", "days"]


def staffing_rows(cells: DataFrame) -> DataFrame:
    """(file, row, project_name, person, m1..m12) of the data block, names filled down, cleaned.

    Month values are doubles: ``-``, blanks and non-numbers are 0. Subtotal rows and rows with
    text in any month cell are removed.
    """
    fields = {"project_name": (PROJECT_MARKER, 0), "person": (PERSON_MARKER, 0)}
    fields.update({f"m{i}": (FIRST_MONTH_MARKER, i - 1) for i in range(1, 13)})
    t = sheet_table(cells.where(F.col("sheet") == STAFFING_SHEET), fields, anchor=NUMBER_MARKER,
                    span=(NUMBER_MARKER, LAST_MONTH_MARKER))
    t = fill_down(t, "project_name", ["file", "sheet"], ["row"])
    text_in_month = F.lit(False)
    months = []
    for i in range(1, 13):
        v = F.trim(F.col(f"m{i}"))
        blank = v.isNull() | (v == "") | (v == "-")
        text_in_month = text_in_month | (F.col(f"m{i}_is_text") & ~blank)
        num = v.try_cast("double")
        months.append(F.when(blank | F.isnan(num), F.lit(0.0)).otherwise(num).alias(f"m{i}"))
    person = F.coalesce(F.col("person"), F.lit("nan"))
    return (t.where(~text_in_month & ~F.lower(person).contains(SUBTOTAL_TEXT))
            .select("file", "row", "project_name", person.alias("person"), *months))


def unique_initials(persons: DataFrame) -> DataFrame:
    """(initials key, person_id) for initials held by exactly one person."""
    return (persons.groupBy(match_key("initials").alias("__ik"))
            .agg(F.count(F.lit(1)).alias("__n"), F.min("person_id").alias("__pid"))
            .where(F.col("__n") == 1).drop("__n"))


def unique_project_names(project_dim: DataFrame) -> DataFrame:
    """(name key, project_id) for project names held by exactly one project."""
    return (project_dim.where(F.col("project_id") != UNKNOWN_ID)
            .groupBy(match_key("project_name").alias("__nk"))
            .agg(F.count(F.lit(1)).alias("__n"), F.min("project_id").alias("__prj"))
            .where(F.col("__n") == 1).drop("__n"))


def staffing_sheet_plan(cells: DataFrame, project_dim: DataFrame, persons: DataFrame, year: int) -> DataFrame:
    """Person-days per project, person and month (date key of the 1st) of the sheet's ``year``.

    The same project, person and month written on several lines of a sheet are summed into one
    row, each project name keeping its own total.
    """
    rows = staffing_rows(cells)
    stacked = rows.select("project_name", "person", F.inline(F.array(
        *[F.struct(F.lit(year * 10000 + i * 100 + 1).alias("date_key"), F.col(f"m{i}").alias("days"))
          for i in range(1, 13)]))).where(F.col("days") > 0)
    name_up = F.upper(F.trim("project_name"))
    excluded = reduce(lambda a, b: a | b, [name_up.startswith(p) for p in EXCLUDED_PREFIXES])
    stacked = stacked.where(~excluded)
    names = unique_project_names(project_dim)
    stacked = stacked.join(names, match_key("project_name") == names["__nk"], "left")
    initials = unique_initials(persons)
    stacked = stacked.join(initials, match_key("person") == initials["__ik"], "left")
    person_id = F.when(F.trim("person") == PLACEHOLDER_INITIALS, F.lit(PLACEHOLDER_PERSON)) \
        .otherwise(F.coalesce(F.col("__pid"), F.lit(UNKNOWN_ID)))
    resolved = stacked.select(F.coalesce(F.col("__prj"), F.lit(UNKNOWN_ID)).cast("bigint").alias("project_id"),
                              "project_name", person_id.cast("bigint").alias("person_id"),
                              F.col("date_key").cast("int"), "days")
    return (resolved.where(F.col("person_id") != UNKNOWN_ID)
            .groupBy("project_id", "project_name", "person_id", "date_key")
            .agg(F.sum("days").cast("decimal(12,4)").alias("days"))
            .select(*STAFFING_COLUMNS))
