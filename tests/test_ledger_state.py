"""Staged ledger balances and synced account edges across two loads."""

from __future__ import annotations

import datetime as dt

from starloom.plans import planning

T1, T2, T3 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1), dt.datetime(2025, 3, 1)
BAL = "file_name string, month_key int, account string, balance decimal(18,2)"


def test_upsert_errors_by_code(spark):
    cols = "ref_code string, is_open boolean, first_failed date, last_failed date"
    d = dt.date
    old = spark.createDataFrame([("x", True, d(2024, 1, 1), d(2024, 1, 1)), ("y", False, d(2024, 1, 1), d(2024, 1, 8))],
                                cols)
    new = spark.createDataFrame([("x", False, d(2024, 1, 1), d(2024, 1, 1)), ("z", True, d(2024, 2, 1), d(2024, 2, 1))],
                                cols)
    got = {r.ref_code: r.is_open for r in planning.upsert_errors(old, new).collect()}
    assert got == {"x": False, "y": False, "z": True}
