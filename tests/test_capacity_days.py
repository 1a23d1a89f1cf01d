"""Capacity days of several people, on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from starloom.plans import capacity


def test_people_are_dealt_to_tasks_before_their_days_are_listed(spark, monkeypatch):
    monkeypatch.setattr(capacity, "PEOPLE_PER_TASK", 2)
    persons = spark.createDataFrame([(i, "NW") for i in range(10)], "person_id bigint, region string")
    calendars = spark.createDataFrame([(7, "a", 1, [("Monday", 28_800_000)])],
                                      "calendar_id bigint, name string, duration_ms bigint, days array<struct<day_name string, duration_ms bigint>>")
    lists = spark.createDataFrame([("NW", 2024, [("x", "2024-01-02")])],
                                  "region string, year int, entries array<struct<name string, datum string>>")
    absences = spark.createDataFrame([(3, 20240103, 20240104, False), (3, 20240104, 20240105, False), (4, 20240101, 20240105, True)],
                                     "person_id bigint, date_from_key int, date_to_key int, is_deleted boolean")
    intervals = spark.createDataFrame([(i, 7, 20240101, 99991231) for i in range(10)],
                                      "person_id bigint, calendar_id bigint, start_date_key int, end_date_key int")
    found = capacity.daily_capacity(persons, calendars, lists, absences, intervals, upper=dt.date(2024, 1, 7))
    assert found.rdd.getNumPartitions() == 5
    rows = {(r.person_id, r.date_key, r.hours) for r in found.collect()}
    week = [(20240101, D(8)), (20240103, D(0)), (20240104, D(0)), (20240105, D(0))]
    assert rows == {(i, *day) for i in range(10) for day in (week[:1] if i == 3 else week)}
