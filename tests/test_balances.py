"""References without a target, progress of task branches and weekly staffing balance, on small made-up rows."""

from __future__ import annotations

from decimal import Decimal as D

from starloom import jobs
from starloom.plans import audit
from starloom.plans.staffing_balance import staffing_balance


def test_references_count_rows_and_values_without_target(spark):
    rows = spark.createDataFrame([(v,) for v in (1, 1, 7, 7, 8, None)], "a bigint")
    target = spark.createDataFrame([(1,), (2,), (2,), (None,)], "b bigint")
    assert tuple(audit.unresolved_reference(rows, "a", target, "b").first()) == (6, 1, 3, 2)
    assert tuple(audit.unresolved_reference(rows.limit(0), "a", target, "b").first()) == (0, 0, 0, 0)
    text = spark.createDataFrame([("P1 ",), ("x",), ("X ",)], "a string")
    numbers = spark.createDataFrame([("p1",)], "b string")
    assert tuple(audit.unresolved_reference(text, "a", numbers, "b", loose=True).first()) == (3, 0, 2, 1)


def test_weeks_compare_capacity_plan_and_bookings(spark):
    persons = spark.createDataFrame([(1,)], "person_id bigint")
    capacity = spark.createDataFrame([(1, 20240101 + i, D(8)) for i in range(4)] + [(2, 20240101, D(8))],
                                     "person_id bigint, date_key int, hours decimal(12,2)")
    plan = spark.createDataFrame([(1, 20240103, D(5))], "person_id bigint, date_key int, days decimal(18,6)")
    bookings = spark.createDataFrame([(1, 20240102, D(240), True), (1, 20240102, D(240), False), (1, 20231231, D(1), None)],
                                     "person_id bigint, date_key int, minutes decimal(9,2), billable boolean")
    got = {r.week: tuple(r)[2:] for r in staffing_balance(persons, capacity, plan, bookings).collect()}
    assert got == {"2024-W01": (D(4), D(5), D(1), D("0.5"), D(-1)), "2023-W52": (D(0), D(0), D("0.0021"), D(0), D(0))}


def test_jobs_run_on_odd_tables(spark, odd_dir):
    assert jobs.unresolved_references(spark, odd_dir).count() == len(audit.REFERENCES)
    for job, key in ((jobs.task_progress, ["task_id"]), (jobs.staffing_balance, ["person_id", "week"]),
                     (jobs.day_attributes, ["cube_id", "element"]), (jobs.period_attributes, ["cube_id", "level", "period"])):
        rows = job(spark, odd_dir)
        assert rows.count() == rows.select(key).distinct().count() > 0
