"""Tables kept by months, the load log, plan loads one at a time, late tasks and comment texts."""

from __future__ import annotations

import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.operators.merge import merge_extract
from starloom.plans import planning, worklogs
from starloom.sources.warehouse import live_folders, load_log, publish, read_table, replace_months
from starloom.streaming import bookings as stream
from tests.test_streaming import PART_A, PART_B, PART_C, SCHEMA, _expected, _result


def test_a_load_writes_only_its_months(spark, workdir):
    def load(rows, first):
        return sorted(r.id for r in replace_months(spark.createDataFrame(rows, "id int, date_key int"), workdir, "t", "date_key", first).collect())

    def stored():
        return sorted(r.id for r in read_table(spark, workdir, "t").collect())

    assert load([(1, 20241101), (2, 20241205), (3, 20250102)], 202411) == [1, 2, 3]
    old = {f for f in live_folders(spark, workdir, "t") if f.endswith("202411")}
    for _ in range(2):  # December is empty now; a repeated load changes nothing
        assert load([(4, 20250103)], 202412) == [4]
        assert stored() == [1, 4] and old <= set(live_folders(spark, workdir, "t"))
    assert load([], 202412) == [] and stored() == [1]


def test_load_log_keeps_failed_loads_without_an_end(spark, workdir):
    def load(stored, rows, **checks):
        extract = spark.createDataFrame(rows, "id int, v string")
        return publish(merge_extract(stored, extract, "id", ["v"]), "t", root=workdir, **checks)

    stored = load(None, [(1, "a"), (2, "b")])
    with pytest.raises(ValueError):
        load(stored, [(4, None)], not_null=("v",))
    stored = load(stored, [(2, "c"), (3, None)])
    assert sorted(map(tuple, stored.collect())) == [(1, "a"), (2, "c"), (3, None)]
    log = load_log(spark, workdir, ["t"]).orderBy("started").collect()
    assert [(r.inserted, r.updated, r.unchanged, r.missing) for r in log] == [(2, 0, 0, 0), (None,) * 4, (1, 1, 0, 1)]
    assert [r.ended is not None for r in log] == [True, False, True]


def test_plan_loads(spark):
    """Two exports a day replace each other; older ones are refused."""
    def sums(*rows):
        return spark.createDataFrame([(1, -1, p, 20250101, 20250131, True, False, Decimal(d)) for p, d in rows],
                                     "project_id long, deal_id long, person_id long, start_date_key int, end_date_key int, "
                                     "billable boolean, reserved boolean, days decimal(18,4)")

    def versions(df):
        return sorted((r.person_id, int(r.days), r.row_start, r.row_end) for r in df.collect())

    first = planning.load_plan(None, sums((1, 5), (2, 3)), 20250106)
    wrong = planning.load_plan(first, sums((1, 9)), 20250113)
    assert versions(wrong) == [(1, 5, 19000101, 20250112), (1, 9, 20250113, 99991231), (2, 3, 19000101, 20250112)]
    right = planning.load_plan(wrong, sums((1, 7), (2, 3)), 20250113)
    assert versions(right) == [(1, 5, 19000101, 20250112), (1, 7, 20250113, 99991231), (2, 3, 19000101, 99991231)]
    with pytest.raises(ValueError, match="older"):
        planning.load_plan(right, sums((1, 7)), 20250106)


def test_first_text_of_rich_comments(spark):
    """Made-up comments with mentions, and with fields in another order."""
    docs = [{"type": "doc", "content": [{"type": "mention", "attrs": {"id": "7", "text": "@someone"}}, {"type": "text", "text": "hello"}]},
            {"content": [{"type": "text", "text": "child"}], "text": "own"},
            {"content": [{"content": [{"text": "deep"}], "type": "p"}, {"text": "late"}], "version": 1},
            {"type": "doc", "content": [{"type": "mention", "attrs": {"text": "@x"}}]}, {"text": "a \"text\": \"b\" ], \"c\""}]
    comment, state = worklogs.first_comment_text("doc")
    rows = spark.createDataFrame([(json.dumps(d),) for d in docs], "doc string").select(comment, state).collect()
    assert [tuple(r) for r in rows] == [("hello", "ok"), ("own", "ok"), ("deep", "ok"), ("N/A", "none"), (docs[-1]["text"], "ok")]


def test_stop_while_buckets_are_replaced(spark, workdir, monkeypatch):
    parts = [spark.createDataFrame(p, SCHEMA) for p in (PART_A, PART_B, PART_C)]
    stream.upsert_batch(spark, workdir, parts[0], buckets=3)
    finish = stream._replace_buckets

    def stop(spark, staged, table):
        for name in os.listdir(table):
            if name.startswith("bucket="):  # as if the load had stopped after clearing the buckets
                os.rename(os.path.join(table, name), os.path.join(workdir, "lost-" + name))
        raise InterruptedError

    monkeypatch.setattr(stream, "_replace_buckets", stop)
    with pytest.raises(InterruptedError):
        stream.upsert_batch(spark, workdir, parts[1].unionByName(parts[0]), buckets=3)
    monkeypatch.setattr(stream, "_replace_buckets", finish)
    for part in parts[1:]:
        stream.upsert_batch(spark, workdir, part, buckets=3)
    assert _result(spark, workdir) == _expected(spark, [PART_A, PART_B, PART_C])
    assert not spark.read.parquet(f"{workdir}/{stream.CURRENT_TABLE}").where(F.col("work_time_id").isNull()).count()
