"""Plan days spread over capacity days, on small made-up rows."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from starloom.plans import planning

PLAN = ("project_id bigint, deal_id bigint, internal_id bigint, person_id bigint, start_date_key int, end_date_key int, "
        "billable boolean, reserved boolean, days decimal(9,4)")


@pytest.fixture()
def days(spark):
    """Person 1 works on 30 and 31 January and 1 February, person 2 never."""
    return spark.createDataFrame([(1, d, D(8)) for d in (20240130, 20240131, 20240201)], "person_id bigint, date_key int, hours decimal(12,2)")


def test_shares_cross_months_and_fall_back_to_the_start(spark, days):
    rows = [(5, -1, -1, 1, 20240129, 20240204, True, False, D(6)), (5, -1, -1, 2, 20240129, 20240204, True, False, D(6)),
            (5, -1, -1, 1, 20240131, 20240131, True, False, D(2))]
    rates = spark.createDataFrame([], "person_id bigint, project_id bigint, rate decimal(13,4)")
    found = planning.daily_plan(spark.createDataFrame(rows, PLAN), days, rates)
    assert sorted((r.person_id, r.date_key, r.days) for r in found.collect()) == [
        (1, 20240130, D(2)), (1, 20240131, D(2)), (1, 20240201, D(2)), (2, 20240129, D(6))]


def test_capacity_is_not_broadcast(spark, days):
    plan = spark.createDataFrame([(5, -1, -1, 1, 20240129, 20240204, True, False, D(6))], PLAN)
    spread = planning._spread(plan, days, planning.PLAN_COLUMNS)
    spread.collect()
    assert "Broadcast" not in spread._jdf.queryExecution().executedPlan().toString()
