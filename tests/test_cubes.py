"""Calendar feeds of planning cubes, on small cubes with known periods."""

from __future__ import annotations

import datetime as dt

import pytest

from starloom.plans import cubes


def days(spark, *ranges):
    rows = [(cube, first + dt.timedelta(days=i)) for cube, first, last in ranges for i in range((last - first).days + 1)]
    return spark.createDataFrame(rows + rows[:3], "cube_id bigint, day date")


@pytest.fixture()
def winter(spark):
    """Cube 1 lists December 2023 to March 2024, cube 2 one Sunday and a day too early to count."""
    return days(spark, (1, dt.date(2023, 12, 1), dt.date(2024, 3, 31)), (2, dt.date(2027, 1, 3), dt.date(2027, 1, 3)),
                (2, dt.date(2021, 12, 31), dt.date(2021, 12, 31)))


def test_periods_know_their_whole_span_and_neighbours(winter):
    got = {(r.cube_id, r.level, r.period): tuple(r)[3:] for r in cubes.period_attributes(winter).collect()}
    assert got[2, "week", "2026-W53"] == (53, 20261228, 20270103, "2026-W52", "2027-W01")
    assert got[2, "year", "2027"] == (2027, 20270101, 20271231, "2026", "2028")
    assert got[1, "quarter", "2023-Q4"] == (4, 20231001, 20231231, "2023-Q3", "2024-Q1")
    assert got[1, "month", "2024-02"] == (2, 20240201, 20240229, "2024-01", "2024-03")
    assert len([k for k in got if k[0] == 2]) == 4


def test_trees_weigh_weeks_by_their_workdays(winter):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in cubes.day_hierarchy(winter).collect()}
    assert got[1, "2024-01", "2024-W05"] == (0.6, 4) and got[1, "2024-02", "2024-W05"] == (0.4, 4)
    assert got[1, "2024.02", "2024-02-29"] == (1.0, 9) and got[1, "Total.", "2024."] == (1.0, 6)
    assert {k[1:] for k in got if k[0] == 2} == {
        ("Total", "2027"), ("2027", "2027-Q1"), ("2027-Q1", "2027-01"), ("2026-W53", "2027-01-03"), ("Total.", "2027."),
        ("2027.", "2027.Q1"), ("2027.Q1", "2027.01"), ("2027.01", "2027-01-03")}


def test_workdays_add_up_from_week_parts(winter):
    got = {tuple(r)[:5]: tuple(r)[5:] for r in cubes.month_workdays(winter).collect()}
    assert got[1, "segment", "2024-Q1", "2024-01", "2024-W05"] == (3, 3)
    assert got[1, "segment", "2024-Q1", "2024-02", "2024-W05"] == (4, 2)
    assert got[1, "month", "2024-Q1", "2024-02", ""] == (29, 21) and got[1, "quarter", "2024-Q1", "", ""] == (91, 65)
    assert got[2, "segment", "2027-Q1", "2027-01", "2026-W53"] == (1, 0)


def test_elements_carry_the_attributes_of_their_level(winter):
    got = {(r.cube_id, r.element): r for r in cubes.day_attributes(winter).collect()}
    week = got[1, "2024-W05"]
    assert (week.first_day, week.last_day, week.days, week.month, week.month_name_de, week.iso_week, week.weekday) == (
        "2024-01-29", "2024-02-04", 7, 2, "Januar", 5, 0)
    leap = got[1, "2024-02-29"]
    assert (leap.weekday_name_de, leap.weekday_name_en, leap.day_of_year, leap.is_end_of_month, leap.is_weekend) == (
        "Donnerstag", "Thursday", 60, 1, 0)
    assert (got[1, "2024-Q1"].year, got[1, "2024-Q1"].quarter, got[1, "2024.Q1"].sort_key) == (2024, 0, 6)
    assert got[1, "2024.02"].month_name_en == got[1, "2024-02"].month_name_en == "February"
