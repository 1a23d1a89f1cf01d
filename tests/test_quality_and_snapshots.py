"""Constraint checks, repairs, the latest-snapshot pick and the active-entity filters."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from starloom.operators.quality import ConstraintViolation, backfill, check_constraints, constraint_violations, delete_where
from starloom.plans.people import active_people
from starloom.plans.projects import running_projects
from starloom.sources.snapshots import latest_snapshot_path
from starloom.sources.warehouse import publish, read_table


def _df(spark):
    return spark.createDataFrame([(1, "a", True), (1, "b", True), (2, None, False), (3, "c", False), (3, "d", True)],
                                 "id bigint, name string, live boolean")


def test_constraint_violations(spark):
    got = {(r.rule, r.columns): r.violating_rows for r in constraint_violations(
        _df(spark), not_null=["id", "name"], unique=[["id"], ["name"]]).collect()}
    assert got == {("not_null", "id"): 0, ("not_null", "name"): 1, ("unique", "id"): 4, ("unique", "name"): 0}
    filtered = constraint_violations(_df(spark), unique=[["id"]], unique_where=F.col("live")).collect()
    assert [r.violating_rows for r in filtered] == [2]


def test_check_constraints_stops_a_write(spark, workdir):
    check_constraints(_df(spark), "t", not_null=["id"])
    with pytest.raises(ConstraintViolation, match="unique\\(id\\): 4 rows"):
        check_constraints(_df(spark), "t", unique=[["id"]])
    spark.conf.set("spark.starloom.warehouse.dir", os.path.join(workdir, "wh"))
    try:
        with pytest.raises(ConstraintViolation):
            publish(_df(spark), "people", unique=(("id",),))
        assert read_table(spark, os.path.join(workdir, "wh"), "people") is None
        assert os.listdir(os.path.join(workdir, "wh", "people")) == []
        assert publish(_df(spark), "people", not_null=("id",)).count() == 5
    finally:
        spark.conf.unset("spark.starloom.warehouse.dir")


def test_backfill_and_delete_where(spark):
    df = _df(spark)
    fixed = {(r.id, r.name) for r in backfill(df, F.col("name").isNull(), {"name": F.lit("x")}).collect()}
    assert (2, "x") in fixed and (1, "a") in fixed
    assert sorted(r.id for r in delete_where(df, F.col("name") == "a").collect()) == [1, 2, 3, 3]


def test_latest_snapshot_path(spark, workdir):
    now = time.time()
    for i, name in enumerate(["2025/01/03/0615.json", "2025/01/06/0615.json", "2025/01/06/0630.txt"]):
        path = os.path.join(workdir, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write("{}")
        os.utime(path, (now - 100 + i * 10, now - 100 + i * 10))
    assert latest_snapshot_path(spark, workdir).endswith("2025/01/06/0630.txt")
    assert latest_snapshot_path(spark, workdir, pattern="*.json").endswith("2025/01/06/0615.json")
    assert latest_snapshot_path(spark, workdir, contains="2025/01/03").endswith("2025/01/03/0615.json")
    with pytest.raises(FileNotFoundError):
        latest_snapshot_path(spark, workdir, contains="2024/")


def test_active_entities(spark):
    persons = spark.createDataFrame([(1, ""), (2, "2024-06-30"), (3, None), (4, "  ")],
                                    "person_id bigint, date_of_leaving string")
    assert sorted(r.person_id for r in active_people(persons).collect()) == [1, 3, 4]
    projects = spark.createDataFrame([(1, dt.date(2025, 1, 6)), (2, dt.date(2025, 1, 7)), (3, None)],
                                     "project_id bigint, end_date date")
    assert sorted(r.project_id for r in running_projects(projects, dt.date(2025, 1, 6)).collect()) == [2, 3]
