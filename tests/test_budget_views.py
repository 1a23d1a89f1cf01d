"""The budget views' measures hold their defining identities on the small sample tables."""

from __future__ import annotations

from decimal import Decimal

from starloom import jobs
from starloom.plans import issues

CENT = Decimal("0.01")


def _minus(a, b):
    return None if a is None else a - (b or 0)


def _close(a, b, tol=CENT * 2):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol


def test_project_budget_identities(spark, tiny_dir):
    rows = jobs.project_budget(spark, tiny_dir).collect()
    assert rows and len({r.project_id for r in rows}) == len(rows)
    for r in rows:
        for sfx in ("", "_hours"):
            budget, invoiced = r["budget" + sfx], r["invoiced" + sfx]
            worked_less_invoiced = r["worked_less_invoiced" + sfx]
            worked = None if worked_less_invoiced is None else worked_less_invoiced + (invoiced or 0)
            assert _close(r["budget_less_invoiced" + sfx], _minus(budget, invoiced))
            assert _close(r["budget_less_worked" + sfx], _minus(budget, worked))
            assert _close(r["left_after_estimates" + sfx], _minus(r["budget_less_worked" + sfx],
                                                                  r["open_estimates" + sfx]))
            assert _close(r["left_after_plan" + sfx], _minus(r["left_after_estimates" + sfx], r["future_plan" + sfx]))


def test_budget_remaining_identities(spark, tiny_dir):
    rows = jobs.budget_remaining(spark, tiny_dir).collect()
    assert rows
    for r in rows:
        assert r.worked_days is not None and r.worked_days >= 0
        assert _close(r.days_left, None if r.budget_days is None else r.budget_days - r.worked_days)
        assert _close(r.money_left, _minus(r.budget, r.invoiced))


def test_issues_are_priced_without_a_broadcast_of_issues(spark):
    effort = spark.createDataFrame([(1, 1, 5400, 0, 3600)], "issue_id long, sprint_id long, original_estimate long, time_spent long, remaining long")
    dim = spark.createDataFrame([(1, "AB-1", "x")], "issue_id long, issue_key string, assignee_account string")
    keys = spark.createDataFrame([("ab-1", 7)], "issue_key_m string, project_id long")
    users = spark.createDataFrame([("x", 3)], "tracker_account string, person_id long")
    rates = spark.createDataFrame([(3, 7, Decimal(100))], "person_id long, project_id long, rate decimal(13,4)")
    costs = issues.issue_costs(effort, dim, keys, users, rates)
    assert costs._jdf.queryExecution().optimizedPlan().toString().count("rightHint=(strategy=merge)") == 2
    assert [(r.issue_id, r.project_id, r.person_id, r.estimate_cost) for r in costs.collect()] == [(1, 7, 3, 100)]
