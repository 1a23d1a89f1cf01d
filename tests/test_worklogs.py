"""Reconciled worklogs on their way to prices and hints: how their rows are spread and how often they are worked out."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from starloom import jobs
from starloom.plans.worklogs import with_issue_project


def test_only_tracker_rows_look_up_a_project_and_bookings_stay_spread(spark):
    rows = [(f"A-{i}", i, 20240101, None, "pm_only") for i in range(400)]
    rows += [("A-1", 1, 20240101, "A-1", "matched"), (None, None, None, "a-1 ", "tracker_only"), (None, None, None, "B-1", "tracker_only")]
    reconciled = spark.createDataFrame(rows, "pm_issue_key string, pm_person_id bigint, pm_date_key int, tracker_issue_key string, state string")
    projects = spark.createDataFrame([("a-1", 7)], "issue_key_m string, project_id bigint").hint("merge")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = with_issue_project(reconciled, projects).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(found) == len(rows)
    assert [(r.tracker_issue_key, r["__issue_project"]) for r in found if r["__issue_project"]] == [("a-1 ", 7)]
    assert max(Counter(r.task for r in found).values()) < 100


def test_unmatched_worklogs_are_reconciled_once(spark, tiny_dir):
    """The result reads the reconciled rows from their table, not the extracts again for each hint."""
    assert not [f for f in jobs.unmatched_worklogs(spark, tiny_dir).inputFiles() if "tracker_worklogs" in f]
