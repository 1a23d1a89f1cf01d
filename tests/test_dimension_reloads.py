"""Reloading a dimension keeps its surrogate keys and first-insert times and one unknown member."""

from __future__ import annotations

from starloom import jobs
from starloom.sources.warehouse import read_table, warehouse_root


def _stored(spark, tiny_dir, name, key):
    table = read_table(spark, jobs._state_root(spark, tiny_dir), name)
    return {r[key]: (r.sk, r.insert_ts) for r in table.collect()}


def test_reloads_keep_keys(spark, tiny_dir, workdir):
    spark.conf.set("spark.starloom.warehouse.dir", workdir + "/wh")
    try:
        assert warehouse_root(spark) == workdir + "/wh"
        for name, key in (("project_dimension", "project_id"), ("person_dimension", "person_id")):
            first_rows = sorted(tuple(r) for r in getattr(jobs, name)(spark, tiny_dir).collect())
            first = _stored(spark, tiny_dir, name, key)
            second_rows = sorted(tuple(r) for r in getattr(jobs, name)(spark, tiny_dir).collect())
            second = _stored(spark, tiny_dir, name, key)
            assert first_rows == second_rows
            assert first == second
            assert sum(1 for k in second if k == -1) == 1
    finally:
        spark.conf.unset("spark.starloom.warehouse.dir")
