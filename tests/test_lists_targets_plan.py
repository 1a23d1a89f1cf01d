"""State lists, customers, deals, extended-team capacity, yearly targets and the ledger plan.

Inputs are small rows built here, with odd ones (repeated ids, NULLs, malformed periods, ties).
Expected results come from plain Python over the same rows.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from starloom.plans import capacity, planning, sales


def test_state_list_keeps_first_record_and_adds_unknown(spark):
    recs = spark.createDataFrame([(2, " Offen ", 5), (2, "Später", 9), (1, "Bezahlt", 7), (None, "x", 1)],
                                 "id bigint, name string, record_no bigint")
    got = sorted((r.list_name, r.state_id, r.state_name) for r in sales.state_dimensions(
        {"invoice_state": recs, "absence_type": recs}).collect())
    assert got == [("absence_type", 1, "Bezahlt"), ("absence_type", 2, "Offen"),
                   ("invoice_state", -1, "<N/A>"), ("invoice_state", 1, "Bezahlt"), ("invoice_state", 2, "Offen")]


def test_customer_dimension(spark):
    recs = spark.createDataFrame([(5, "Acme, Berlin", 2), (5, "Acme Old", 1), (6, "Solo", 3), (6, "Solo 2", 3)],
                                 "customer_id bigint, name string, record_no bigint")
    got = {r.customer_id: (r.customer_name, r.short_name)
           for r in sales.customer_dimension(recs, 0, "Own").collect()}
    assert got[5] == ("Acme Old", "Acme Old")
    assert got[6] in {("Solo", "Solo"), ("Solo 2", "Solo 2")}
    assert got[0] == ("Own", "Own") and got[-2] == ("Deals", "Deals") and got[-1] == ("<N/A>", "<N/A>")
    assert len(got) == 5


def test_deal_keeps_last_open_version(spark):
    ts = dt.datetime
    rows = [(1, "D1 v1", 0, 1, 5, 10.0, ts(2024, 1, 1), 1), (1, "D1 v2", 0, 2, 5, 12.0, ts(2024, 2, 1), 2),
            (1, "D1 won", 1, 3, 5, 12.0, ts(2024, 3, 1), 3),
            (2, "D2 a", 0, 9, 77, 1.0, ts(2024, 1, 1), 2), (2, "D2 b", 0, 1, 5, 2.0, ts(2024, 1, 1), 1),
            (3, "D3 closed", 1, 1, 5, 3.0, ts(2024, 1, 1), 1)]
    versions = spark.createDataFrame(rows, "deal_id bigint, deal_name string, status int, state_id bigint, "
                                           "customer_id bigint, planned_days double, changed_at timestamp, "
                                           "record_no bigint")
    states = spark.createDataFrame([(1,), (2,), (3,)], "state_id bigint")
    customers = spark.createDataFrame([(5,)], "customer_id bigint")
    got = {r.deal_id: (r.deal_name, r.state_id, r.customer_id, r.planned_days)
           for r in sales.deal_dimension(versions, states, customers).collect()}
    assert got == {1: ("D1 v2", 2, 5, D("12.00")), 2: ("D2 b", 1, 5, D("2.00")), -1: ("<N/A>", -1, -1, None)}


def test_external_capacity_spreads_each_cell_over_its_weekdays(spark):
    cells = [("a", "2024-W05", D("10")), ("a", "2024-02", D("21")), ("a", "2024-02-03", D("8")),
             ("b", "2024-02-05", D("8")), ("b", "2024-W5", D("5")), ("b", "2024-13", D("5")), ("c", None, D("1")),
             ("a", "2024-W05", D("10"))]
    df = spark.createDataFrame(cells, "person_code string, period string, hours decimal(18,4)")
    got = capacity.external_capacity(df).collect()
    per_cell = {}
    for r in got:
        per_cell.setdefault((r.person_code, r.period), []).append(r)
    # 2024-W05 runs Mon 29 Jan to Sun 4 Feb: five weekdays; the repeated cell is spread on its own
    assert sorted(r.date_key for r in per_cell[("a", "2024-W05")]) == sorted(
        [20240129, 20240130, 20240131, 20240201, 20240202] * 2)
    assert {r.hours for r in per_cell[("a", "2024-W05")]} == {D("2.0000")}
    # February 2024 has 21 weekdays
    assert len(per_cell[("a", "2024-02")]) == 21 and {r.hours for r in per_cell[("a", "2024-02")]} == {D("1.0000")}
    # a Saturday has no weekday; malformed or missing periods give nothing
    assert ("a", "2024-02-03") not in per_cell and ("b", "2024-W5") not in per_cell
    assert ("b", "2024-13") not in per_cell and ("c", None) not in per_cell
    assert [(r.date_key, r.hours) for r in per_cell[("b", "2024-02-05")]] == [(20240205, D("8.0000"))]


def test_yearly_targets(spark):
    cap = spark.createDataFrame([(1, 20240102, D("8")), (1, 20240102, D("6")), (1, 20240103, D("8")),
                                 (1, 20230105, D("0")), (2, 20240102, D("8"))],
                                "person_id bigint, date_key int, hours decimal(12,2)")
    targets = spark.createDataFrame([(1, 2024, D("1")), (1, 2023, D("1")), (3, 2024, D("5"))],
                                    "person_id bigint, year int, target_days decimal(18,4)")
    got = {(r.person_id, r.year): (r.workdays, r.daily_target_hours)
           for r in capacity.yearly_targets(targets, cap).collect()}
    assert got == {(1, 2024): (2, D("4.0000")), (1, 2023): (1, D("8.0000")), (3, 2024): (0, None)}


def test_labels_close_and_reopen(spark):
    """An error list over three loads of a made-up plan."""
    def step(errors, day, *labels):
        failing = spark.createDataFrame([(x,) for x in labels], "label string")
        return planning.track_unmapped(errors, failing, dt.date(2025, 1, day), "label")

    first = step(None, 6, "Kosten", "Fremd")
    second = step(first, 13, "Fremd")
    third = step(step(second, 20, "Kosten"), 20, "Kosten")
    got = {r.label: (r.is_open, r.first_failed.day, r.last_failed.day) for r in third.collect()}
    assert {r.label: r.is_open for r in second.collect()} == {"Kosten": False, "Fremd": True}
    assert got == {"Kosten": (True, 6, 20), "Fremd": (False, 6, 13)}


def test_deal_states(spark):
    states = sales.deal_state_dimension(spark.createDataFrame(
        [(1, " Offer", "New ", 1), (1, "Old", "x", 2), (None, "none", "x", 3)], "id long, name string, pipeline string, record_no int"))
    deals = spark.createDataFrame([(7, "A", 1, 3, None), (8, "B", 9, 3, None), (-1, "<N/A>", -1, -1, None)],
                                  "deal_id long, deal_name string, state_id long, customer_id long, planned_days decimal(18,2)")
    got = sorted((r.deal_id, r.state_name, r.pipeline) for r in sales.deals_by_state(deals, states).collect())
    assert got == [(7, "Offer", "New"), (8, "<N/A>", "<N/A>")]
