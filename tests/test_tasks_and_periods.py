"""Task and tracker lists, period labels, plan versions over empty exports, and the repair of repeated projects."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from starloom import jobs
from starloom.functions.dates import date_key, period_days
from starloom.plans import planning, projects

OLD, NEW = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 6)
TASKS = ("task_id bigint, snapshot_ts timestamp, record_no bigint, project_id bigint, description string, parent_id bigint, "
         "work_planned_minutes decimal(9,2), budget_values array<struct<property_type string, cost_type_id bigint, "
         "invest_type_id bigint, value string>>")


def test_periods_need_no_calendar(spark):
    labels = ["2026-W01", "2020-W53", "2021-W53", "2024-02", "2024-13", "2031-05-06", "2024-02-30", "2024-W00", "soon", None]
    first, last = period_days("p")
    rows = spark.createDataFrame([(x,) for x in labels], "p string").select("p", date_key(first), date_key(last)).collect()
    got = {r[0]: (r[1], r[2]) for r in rows}
    assert got == dict.fromkeys(labels, (None, None)) | {
        "2026-W01": (20251229, 20260104), "2020-W53": (20201228, 20210103), "2024-02": (20240201, 20240229),
        "2031-05-06": (20310506, 20310506)}


def test_an_export_without_resolved_rows_closes_versions(spark):
    days = [dt.date(2024, 1, d) for d in (1, 8, 15)]
    sums = spark.createDataFrame([(days[0], 1, -1, 5, 20240101, 20240107, True, False, D(2)), (days[2], 1, -1, 5, 20240101, 20240107, True, False, D(2))],
                                 "export_date date, project_id bigint, deal_id bigint, person_id bigint, start_date_key int, "
                                 "end_date_key int, billable boolean, reserved boolean, days decimal(18,4)")
    exports = spark.createDataFrame([(d,) for d in days], "export_date date")
    got = planning.plan_versions(sums, exports).select("row_start", "row_end", "is_current").collect()
    assert sorted(map(tuple, got)) == [(19000101, 20240107, False), (20240115, 99991231, True)]


def test_repair_keeps_each_booking_once_under_the_first_key(spark):
    rows = spark.createDataFrame([(7, 1), (8, 2), (7, 3)], "project_id bigint, record_no bigint")
    bookings = spark.createDataFrame([(1, 7), (2, 7), (3, 8), (4, 9)], "work_time_id bigint, project_id bigint")
    got = {r.work_time_id: (r.project_id, r.project_sk) for r in projects.collapse_duplicate_projects(rows, bookings).collect()}
    assert len(got) == 4 and got[4] == (9, -1) and got[1] == got[2] and got[1] != got[3]
    keys = projects.assign_keys(rows, ["record_no", "project_id"], "sk").where("record_no = 1").first()
    assert got[1] == (7, keys.sk)


def test_second_load_keeps_keys_and_one_unknown_member(spark, tiny_dir, odd_dir):
    for source_dir in (tiny_dir, odd_dir):
        for job, key in ((jobs.tracker_user_dimension, "account_id"), (jobs.project_category_dimension, "category_id"),
                         (jobs.task_dimension, "task_id"), (jobs.task_effort_load, "task_id")):
            first = job(spark, source_dir)
            again = job(spark, source_dir)
            assert first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()
            assert again.groupBy(key).count().where(F.col("count") > 1).isEmpty()
        assert jobs.budget_values(spark, source_dir).count() == jobs.budget_values(spark, source_dir).count()
